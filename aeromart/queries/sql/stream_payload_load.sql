-- uses: normalize_payloads, source_registry, blocked_days
WITH streamed AS (
    SELECT * FROM (
        SELECT n.*, fetched_at, observed_at::DATE AS day
        FROM normalize_payloads n JOIN payloads USING (payload_id)
    )
    SEMI JOIN (SELECT * FROM source_registry WHERE error IS NULL) USING (source_type, station_id)
    ANTI JOIN blocked_days USING (source_type, station_id, day)
    QUALIFY row_number() OVER (
        PARTITION BY source_type, station_id, indicator_code, observed_at, local_hour_occurrence
        ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT source_type, station_id, observed_at, local_hour_occurrence, indicator_code, indicator_name,
       value_numeric, source_row_hash, fetched_at AS extracted_at
FROM streamed
UNION ALL
SELECT * FROM measurements
ANTI JOIN streamed
    USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
