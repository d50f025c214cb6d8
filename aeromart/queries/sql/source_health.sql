-- uses: incremental_plan
WITH aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_key ORDER BY created_at DESC, ingestion_audit_id DESC) AS age
    FROM ingestion_audit
), fresh AS (
    SELECT source_type || '_station_' || station_id AS source_key, max(observed_at) AS observed_at
    FROM measurements WHERE value_numeric IS NOT NULL GROUP BY source_key
)
SELECT source_key, watermark_date, (DATE '2026-03-11' - watermark_date)::INT AS lag_days,
       count(status) AS run_count, count(*) FILTER (status <> 'success') AS failed_runs,
       arg_min(status, age) AS last_status,
       max(created_at) FILTER (status = 'success') AS last_success_at,
       coalesce(min(age) FILTER (status = 'success') - 1, count(status)) AS failures_since_success,
       max(observed_at) AS last_observed_at
FROM incremental_plan LEFT JOIN aged USING (source_key) LEFT JOIN fresh USING (source_key)
GROUP BY source_key, watermark_date
