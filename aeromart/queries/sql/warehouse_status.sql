SELECT coalesce(source_key, 'all') AS scope, count(*) AS row_count,
       count(DISTINCT source_type) AS source_type_count,
       count(DISTINCT station_id) AS station_count,
       count(DISTINCT indicator_code) AS indicator_count,
       count(*) - count(value_numeric) AS null_value_rows,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM (SELECT *, source_type || '_station_' || station_id AS source_key FROM measurements)
GROUP BY ROLLUP (source_key)
