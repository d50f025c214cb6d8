-- uses: upsert_measurements, current_deliveries
-- Facts are decided within a source, so after each delivery a source is as before or as after all.
WITH turns AS (
    SELECT source_type, station_id,
           least(row_number() OVER (ORDER BY count(*) DESC, station_id, source_type), 3) AS turn
    FROM current_deliveries GROUP BY source_type, station_id
), earlier AS (
    SELECT 'measurements' AS table_name, * FROM measurements
    UNION ALL BY NAME
    SELECT 'fct_air_quality_hourly' AS table_name, * FROM {fct_air_quality_hourly of measurements}
    UNION ALL BY NAME
    SELECT 'fct_pollen_daily' AS table_name, * FROM {fct_pollen_daily of measurements}
), later AS (
    SELECT 'measurements' AS table_name, * FROM upsert_measurements
    UNION ALL BY NAME
    SELECT 'fct_air_quality_hourly' AS table_name, *
    FROM {fct_air_quality_hourly of upsert_measurements}
    UNION ALL BY NAME
    SELECT 'fct_pollen_daily' AS table_name, * FROM {fct_pollen_daily of upsert_measurements}
), versions AS (
    SELECT table_name, source_type, station_id, value_numeric, state, coalesce(turn, 3) AS turn
    FROM (SELECT *, 'earlier' AS state FROM earlier
          UNION ALL SELECT *, 'later' FROM later
          UNION ALL SELECT *, 'changed' FROM (FROM later EXCEPT FROM earlier))
    LEFT JOIN turns USING (source_type, station_id)
), judged AS (
    SELECT *, state = if(turn <= delivery, 'later', 'earlier') AS is_stored
    FROM (SELECT unnest([1, 2, 3]) AS delivery)
    CROSS JOIN (SELECT unnest(['measurements', 'fct_air_quality_hourly', 'fct_pollen_daily'])
                AS table_name)
    LEFT JOIN versions USING (table_name)
)
SELECT delivery, table_name, count(*) FILTER (is_stored) AS stored_rows,
       count(DISTINCT (source_type, station_id)) FILTER (is_stored) AS stored_sources,
       coalesce(sum(abs(value_numeric)) FILTER (is_stored AND isfinite(value_numeric)), 0)
           AS value_total,
       count(*) FILTER (state = 'changed' AND turn = delivery) AS changed_rows
FROM judged GROUP BY ALL
