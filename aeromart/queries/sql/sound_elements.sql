-- uses: typed_elements, validate_rows
-- The elements of payloads without errors, placed against their window.
SELECT *,
       if(source_type = 'pollen', observed_at::DATE::TIMESTAMP, observed_at) AS compared_at,
       CASE WHEN compared_at NOT BETWEEN fetch_start AND fetch_end + INTERVAL 23 HOUR THEN 'outside'
            WHEN compared_at NOT BETWEEN window_start AND window_end + INTERVAL 23 HOUR
                THEN 'padding'
            ELSE 'kept' END AS place
FROM typed_elements ANTI JOIN validate_rows USING (payload_id)
