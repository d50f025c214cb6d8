-- uses: trim_to_window
-- Each payload with its counts and whether its whole run succeeded.
SELECT * EXCLUDE (body), source_type || '_station_' || station_id AS source_key,
       bool_and(rows_read IS NOT NULL) OVER (PARTITION BY batch_id, source_type, station_id)
           AS succeeded
FROM payloads LEFT JOIN trim_to_window USING (payload_id)
