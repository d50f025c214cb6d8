-- uses: upsert_measurements
WITH readings AS (
    SELECT 'live' AS side, * EXCLUDE (extracted_at) FROM measurements
    UNION ALL SELECT 'trial', * EXCLUDE (extracted_at) FROM upsert_measurements
), hours AS (
    SELECT 'live' AS side, * FROM {air_quality_hourly of measurements}
    UNION ALL SELECT 'trial', * FROM {air_quality_hourly of upsert_measurements}
), days AS (
    SELECT 'live' AS side, * EXCLUDE (extracted_at) FROM {fct_pollen_daily of measurements}
    UNION ALL
    SELECT 'trial', * EXCLUDE (extracted_at) FROM {fct_pollen_daily of upsert_measurements}
), stored(model, side, station_key, observed_at, key, content) AS (
    SELECT 'measurements', side, source_type || ':' || station_id, observed_at,
           json_array(indicator_code, observed_at, local_hour_occurrence),
           json_array(*COLUMNS(* EXCLUDE (side)))
    FROM readings
    UNION ALL
    SELECT 'air_quality_hourly', side, station_key, observed_at,
           json_array(date_key, hour_key, hour_occurrence_in_day),
           json_array(*COLUMNS(* EXCLUDE (side)))
    FROM hours
    UNION ALL
    SELECT 'fct_pollen_daily', side, station_key, observed_at,
           json_array(indicator_key, date_key, indicator_name),
           json_array(*COLUMNS(* EXCLUDE (side)))
    FROM days
), keys AS (
    SELECT model, station_key, date_trunc('month', observed_at)::DATE AS month_start, key,
           bool_or(side = 'live') AS in_live, bool_or(side = 'trial') AS in_trial,
           count(DISTINCT regexp_replace(content, '-0\.0\b', '0.0', 'g')) AS versions
    FROM stored GROUP BY ALL
)
SELECT model, station_key, month_start, count(*) FILTER (in_live) AS live_rows,
       count(*) FILTER (in_trial) AS trial_rows, count(*) FILTER (NOT in_live) AS added_rows,
       count(*) FILTER (NOT in_trial) AS removed_rows,
       count(*) FILTER (versions > 1) AS changed_rows
FROM keys GROUP BY ALL
