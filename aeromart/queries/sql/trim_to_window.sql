-- uses: sound_elements
SELECT payload_id, count(place) AS rows_read,
       count(*) FILTER (place = 'outside') AS trimmed_out_of_window,
       count(*) FILTER (place = 'padding') AS trimmed_from_padding,
       count(*) FILTER (place = 'kept') AS rows_kept
FROM payloads ANTI JOIN validate_rows USING (payload_id) LEFT JOIN sound_elements USING (payload_id)
GROUP BY payload_id
