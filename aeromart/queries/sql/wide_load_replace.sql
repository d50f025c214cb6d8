-- uses: pivot_last_wins
SELECT w.* EXCLUDE (payload_id), TIMESTAMPTZ '2026-03-12 12:15:00+00' AS loaded_at
FROM pivot_last_wins w JOIN payloads USING (payload_id)
QUALIFY row_number() OVER (
    PARTITION BY w.station_id, observed_at ORDER BY fetched_at DESC, payload_id DESC) = 1
