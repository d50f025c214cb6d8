SELECT source_type, make_timestamp(epoch_us(created_at))::DATE AS run_date, count(*) AS run_count,
       count(*) FILTER (status <> 'success') AS failed_runs,
       sum(if(status = 'success', rows_read, 0))::BIGINT AS rows_read,
       sum(if(status = 'success', records_upserted, 0))::BIGINT AS records_upserted,
       sum(if(status = 'success', split_events, 0))::BIGINT AS split_events
FROM ingestion_audit GROUP BY ALL
