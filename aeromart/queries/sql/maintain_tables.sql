-- uses: upsert_measurements
SELECT 'measurements' AS table_name, observed_at::DATE AS period_date, count(*) AS row_count,
       coalesce(sum(abs(value_numeric)) FILTER (isfinite(value_numeric)), 0) AS value_total,
       0::BIGINT AS superseded_files
FROM upsert_measurements GROUP BY ALL
UNION ALL
SELECT 'ingestion_audit', timezone('UTC', created_at)::DATE, count(*), sum(abs(rows_read)), 0
FROM ingestion_audit GROUP BY ALL
