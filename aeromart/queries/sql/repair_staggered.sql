-- uses: known_elements, detect_staggered, station_catalog
SELECT payload_id, position, station_id, indicator_code, e.observed_at AS reported_at,
       if(is_staggered,
          coalesce(list_position(string_split(indicator_ids, ','), indicator_id::VARCHAR), 0), 0)
           AS shift_hours,
       e.observed_at - to_hours(shift_hours) AS observed_at, value_numeric
FROM known_elements e
JOIN detect_staggered USING (payload_id)
LEFT JOIN station_catalog USING (station_id)
WHERE indicator_code IS NOT NULL
