-- uses: run_payloads
-- The elements read and trimmed in each source's successful runs.
SELECT source_key, sum(if(succeeded, rows_read, 0))::BIGINT AS rows_read,
       sum(if(succeeded, trimmed_out_of_window, 0))::BIGINT AS trimmed_out_of_window,
       sum(if(succeeded, trimmed_from_padding, 0))::BIGINT AS trimmed_from_padding
FROM run_payloads GROUP BY source_key
