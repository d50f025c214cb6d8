-- uses: payload_documents, known_elements
SELECT payload_id, count(indicator_code) AS known_rows,
       count(DISTINCT observed_at) FILTER (indicator_code IS NOT NULL) AS distinct_times,
       24 * (p.fetch_end - p.fetch_start + 1) AS expected_hours,
       known_rows > 0 AND distinct_times > expected_hours AS is_staggered
FROM payload_documents p LEFT JOIN known_elements USING (payload_id)
WHERE p.source_type = 'air_quality' AND json_type(document) = 'ARRAY'
  AND payload_id NOT IN (
      SELECT payload_id FROM known_elements
      WHERE reported_station IS DISTINCT FROM station_id OR indicator_id IS NULL
         OR indicator_code IS NOT NULL AND (observed_at IS NULL OR is_invalid))
GROUP BY payload_id, p.fetch_start, p.fetch_end
