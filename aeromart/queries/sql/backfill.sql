-- uses: source_registry, history_batch, load_range, run_payloads
WITH chunks AS (
    SELECT unnest(range(DATE '2020-01-01', DATE '2026-03-13', INTERVAL 31 DAY))::DATE AS first_day
), loaded AS (
    SELECT source_key, count(DISTINCT first_day) AS good_chunks, count(*) AS new_rows
    FROM history_batch JOIN chunks ON day BETWEEN first_day AND first_day + 30
    GROUP BY source_key
), failed AS (
    SELECT source_key, count(DISTINCT first_day) AS bad_chunks
    FROM run_payloads JOIN chunks
        ON window_start <= least(first_day + 30, DATE '2026-03-12') AND window_end >= first_day
    WHERE NOT succeeded GROUP BY source_key
), counted AS (
    SELECT source_type || '_station_' || station_id AS source_key, count(*) AS all_rows,
           bool_or(source_type IN ('air_quality', 'pollen') AND source_type || ':' || station_id
                   NOT IN (SELECT station_key FROM station_register))
           OR count(*) FILTER (source_type = 'air_quality') > count(
               DISTINCT (indicator_code, date_trunc('hour', observed_at), local_hour_occurrence))
           OR count(DISTINCT (indicator_code, observed_at::DATE, indicator_name))
               FILTER (source_type = 'pollen') > count(DISTINCT (indicator_code, observed_at::DATE))
               AS fails_checks
    FROM load_range GROUP BY source_key
)
SELECT source_key, coalesce(good_chunks, 0) AS loaded_chunks,
       coalesce(bad_chunks, 0) AS failed_chunks, coalesce(new_rows, 0) AS rows_upserted,
       coalesce(all_rows, 0) AS stored_rows,
       CASE WHEN error IS NOT NULL OR bad_chunks > 0 THEN 'load_failed'
            WHEN fails_checks THEN 'checks_failed' ELSE 'advanced' END AS status,
       if(status = 'advanced', greatest(w.watermark_date, DATE '2026-03-11'), w.watermark_date)
           AS watermark_date
FROM source_registry
LEFT JOIN loaded USING (source_key)
LEFT JOIN failed USING (source_key)
LEFT JOIN counted USING (source_key)
LEFT JOIN watermarks w ON watermark_key = 'incremental:' || source_key
