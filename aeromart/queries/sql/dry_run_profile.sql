-- uses: history_batch, source_read_counts
SELECT * FROM (
    SELECT source_key, indicator_code, count(*) AS row_count,
           (sum(count(*)) OVER (PARTITION BY source_key))::BIGINT AS measurements_normalized
    FROM history_batch GROUP BY source_key, indicator_code
) JOIN source_read_counts USING (source_key)
