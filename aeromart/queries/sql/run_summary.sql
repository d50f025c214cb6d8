-- uses: load_audit, history_batch, source_read_counts
WITH audited AS (
    SELECT source_key, count(*) AS run_count, count(*) FILTER (status = 'failed') AS failed_runs,
           sum(split_events)::BIGINT AS split_events,
           sum(duplicate_records)::BIGINT AS duplicate_records
    FROM load_audit GROUP BY source_key
), asked AS (
    SELECT source_key, count(DISTINCT (batch_id, window_start, window_end, fetch_start, fetch_end))
               AS answered_ranges
    FROM run_payloads GROUP BY source_key
), loaded AS (
    SELECT source_key, count(*) AS row_count FROM history_batch GROUP BY source_key
)
SELECT source_key, run_count, failed_runs, answered_ranges + split_events AS windows_requested,
       split_events, rows_read, trimmed_out_of_window, trimmed_from_padding, duplicate_records,
       coalesce(row_count, 0) AS rows_upserted
FROM audited
JOIN asked USING (source_key)
JOIN source_read_counts USING (source_key)
LEFT JOIN loaded USING (source_key)
