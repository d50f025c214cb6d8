-- uses: normalize_payloads, run_payloads, blocked_days
-- The unblocked readings of successful runs, before later fetches replace any.
SELECT n.*, batch_id, fetched_at
FROM normalize_payloads n
JOIN run_payloads USING (payload_id)
ANTI JOIN blocked_days b
    ON b.source_type = n.source_type AND b.station_id = n.station_id AND b.day = observed_at::DATE
WHERE succeeded
