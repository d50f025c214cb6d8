-- uses: upsert_measurements
WITH series AS (
    SELECT 1 AS report_number, * FROM {indicator_completeness of measurements}
    UNION ALL SELECT 2, * FROM {indicator_completeness of upsert_measurements}
), scopes AS (
    SELECT 1 AS report_number, * FROM {warehouse_status of measurements}
    UNION ALL SELECT 2, * FROM {warehouse_status of upsert_measurements}
)
SELECT report_number, source_type, station_id, indicator_code, s.row_count, missing_rows,
       s.null_value_rows, s.first_observed_at, s.last_observed_at, own.row_count AS source_rows,
       own.indicator_count AS source_indicators, whole.station_count AS total_stations,
       whole.indicator_count AS total_indicators
FROM series s JOIN scopes own USING (report_number) JOIN scopes whole USING (report_number)
WHERE own.scope = source_type || '_station_' || station_id AND whole.scope = 'all'
