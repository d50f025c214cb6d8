-- uses: history_batch
SELECT source_type, station_id, observed_at, local_hour_occurrence, indicator_code, indicator_name,
       value_numeric, source_row_hash, TIMESTAMPTZ '2026-03-12 12:15:00+00' AS extracted_at
FROM history_batch
UNION ALL
SELECT * FROM measurements
ANTI JOIN history_batch
    USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
