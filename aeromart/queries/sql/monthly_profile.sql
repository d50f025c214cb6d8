SELECT source_type, station_id, indicator_code, year(observed_at)::INT AS year_number,
       month(observed_at)::INT AS month_number, strftime(observed_at, '%m - %B') AS month_label,
       repeat(' ', 12 - month(observed_at)) || strftime(observed_at, '%b') AS month_short,
       CASE WHEN month(observed_at) IN (12, 1, 2) THEN 'Winter'
            WHEN month(observed_at) <= 5 THEN 'Spring'
            WHEN month(observed_at) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
       count(*) AS row_count, count(v) AS value_count,
       avg(v) FILTER (indicator_code <> 'wd10') AS mean_value,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, if(isfinite(value_numeric), value_numeric, NULL) AS v FROM measurements)
GROUP BY ALL
