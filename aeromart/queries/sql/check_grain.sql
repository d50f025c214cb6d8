-- uses: stage_measurements, fct_air_quality_hourly, fct_pollen_daily
WITH keyed(model, station_key, indicator_key, period_start, occurrence) AS (
    SELECT 'measurements', station_key, indicator_key, observed_at, local_hour_occurrence
    FROM stage_measurements
    UNION ALL
    SELECT 'incoming_rows', source_type || ':' || station_id, source_type || ':' || indicator_code,
           observed_at, local_hour_occurrence
    FROM incoming_rows
    UNION ALL
    SELECT 'fct_air_quality_hourly', station_key, indicator_key, date_trunc('hour', observed_at),
           hour_occurrence_in_day
    FROM fct_air_quality_hourly
    UNION ALL
    SELECT 'fct_pollen_daily', station_key, indicator_key, observed_date::TIMESTAMP, 0
    FROM fct_pollen_daily
)
SELECT *, count(*) AS row_count FROM keyed WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
