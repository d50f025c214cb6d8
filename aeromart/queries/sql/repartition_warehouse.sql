-- uses: upsert_measurements
WITH stored AS (
    SELECT 'measurements' AS table_name, * FROM upsert_measurements
    UNION ALL BY NAME
    SELECT 'fct_air_quality_hourly' AS table_name, *
    FROM {fct_air_quality_hourly of upsert_measurements}
    UNION ALL BY NAME
    SELECT 'fct_pollen_daily' AS table_name, * FROM {fct_pollen_daily of upsert_measurements}
)
SELECT table_name, source_type, station_id, date_trunc('month', observed_at)::DATE AS month_start,
       count(*) AS stored_rows,
       coalesce(sum(abs(value_numeric)) FILTER (isfinite(value_numeric)), 0) AS value_total,
       max(extracted_at) AS last_extracted_at
FROM stored GROUP BY ALL
