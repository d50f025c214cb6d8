-- uses: backfill, source_registry, history_batch, run_payloads, load_audit
WITH chunks AS (
    SELECT unnest(range(DATE '2020-01-01', DATE '2026-03-13', INTERVAL 31 DAY))::DATE AS chunk_start
), reached AS (
    SELECT source_key, chunk_start, least(chunk_start + 30, DATE '2026-03-12') AS chunk_end,
           if(chunk_start <= '2025-11-08', 1, 2) AS attempt,
           if(bool_and(succeeded), 'loaded', 'failed') AS status
    FROM run_payloads JOIN chunks
        ON window_start <= least(chunk_start + 30, DATE '2026-03-12') AND window_end >= chunk_start
    WHERE source_key IN (SELECT source_key FROM source_registry WHERE error IS NULL)
    GROUP BY source_key, chunk_start
), events(source_key, day, kind) AS (
    SELECT source_key, day, 'loaded' FROM history_batch
    UNION ALL
    SELECT source_key, make_timestamp(epoch_us(window_start))::DATE, 'audited' FROM load_audit
    UNION ALL
    SELECT source_type || '_station_' || station_id, observed_at::DATE,
           CASE extracted_at WHEN '2026-03-12 12:15:00+00' THEN 'first'
                             WHEN '2026-03-12 13:15:00+00' THEN 'second' END
    FROM measurements ANTI JOIN history_batch
        USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
)
SELECT r.source_key, chunk_start, chunk_end, attempt, r.status,
       count(*) FILTER (kind = 'loaded') AS rows_upserted,
       count(*) FILTER (kind = 'first' OR kind = 'loaded' AND attempt = 1) AS first_attempt_rows,
       count(*) FILTER (kind = 'second' OR kind = 'loaded' AND attempt = 2) AS second_attempt_rows,
       count(*) FILTER (kind = 'audited') AS audit_rows, watermark_date
FROM reached r JOIN backfill USING (source_key)
LEFT JOIN events e ON e.source_key = r.source_key AND day BETWEEN chunk_start AND chunk_end
GROUP BY ALL
