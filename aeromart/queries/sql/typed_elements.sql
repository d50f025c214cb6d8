-- uses: payload_rows, clean_values
-- Each list element with its payload's header and its fields typed.
SELECT p.* EXCLUDE (body), position, is_object, raw_value, value_numeric, is_invalid,
       if(source_type = 'pollen', 'POLLEN', 'INDICATOR') AS api_type,
       TRY_CAST(regexp_extract(station_text, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
           AS reported_station,
       TRY_CAST(regexp_extract(indicator_text, '^[\s\pZ]*([+-]?\d+)[\s\pZ]*$', 1) AS BIGINT)
           AS indicator_id,
       try_strptime(
           regexp_extract(measured_text, '^[\s\pZ]*(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)[\s\pZ]*$', 1),
           '%Y-%m-%d %H:%M:%S') AS observed_at
FROM payloads p
JOIN payload_rows USING (payload_id)
LEFT JOIN clean_values USING (payload_id, position)
