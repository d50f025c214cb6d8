SELECT source_type || ':' || indicator_code AS indicator_key, source_type, indicator_code,
       first(indicator_name ORDER BY length(indicator_name) DESC, indicator_name DESC)
           AS indicator_name,
       if(source_type = 'pollen', 'daily', 'hourly') AS expected_grain,
       count(DISTINCT indicator_name) AS source_name_variant_count
FROM measurements GROUP BY source_type, indicator_code
