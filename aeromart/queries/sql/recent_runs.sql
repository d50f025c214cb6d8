SELECT (row_number() OVER (ORDER BY created_at DESC, ingestion_audit_id DESC))::INT AS recency,
       ingestion_audit_id, created_at, batch_id, source_key, source_type, station_id, window_start,
       window_end, rows_read::BIGINT AS rows_read, records_upserted::BIGINT AS records_upserted,
       duplicate_records::BIGINT AS duplicate_records, split_events::BIGINT AS split_events, status
FROM ingestion_audit QUALIFY recency <= 10
