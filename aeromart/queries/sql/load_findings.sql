-- uses: source_registry, blocked_days, validate_rows, run_payloads, window_coverage
WITH found AS (
    SELECT source_key, 'blocked_date' AS kind, day AS from_date, day AS to_date
    FROM blocked_days JOIN source_registry USING (source_type, station_id)
    WHERE day BETWEEN '2020-01-01' AND '2026-03-12'
    UNION ALL BY NAME
    SELECT source_key, error AS kind, batch_id, payload_id, position
    FROM validate_rows JOIN run_payloads USING (payload_id)
    UNION ALL BY NAME
    SELECT source_key, 'outside_fetch_range' AS kind, batch_id, payload_id,
           fetch_start AS from_date, fetch_end AS to_date, trimmed_out_of_window AS row_count
    FROM run_payloads WHERE succeeded AND trimmed_out_of_window > 0
    UNION ALL BY NAME
    SELECT source_type || '_station_' || station_id AS source_key, verdict AS kind, batch_id,
           window_start AS from_date, window_end AS to_date
    FROM window_coverage WHERE verdict <> 'covered'
)
SELECT source_key, kind, batch_id, payload_id, position, from_date, to_date, row_count FROM (
    SELECT * FROM found
    WHERE source_key IN (SELECT source_key FROM source_registry WHERE error IS NULL)
    UNION ALL BY NAME
    SELECT source_key, error AS kind FROM source_registry WHERE error IS NOT NULL
)
