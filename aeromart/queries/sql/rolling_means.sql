SELECT station_id, indicator_code, observed_at,
       count(v) OVER hours_8 AS count_8h, avg(v) OVER hours_8 AS mean_8h,
       count(v) OVER hours_24 AS count_24h, avg(v) OVER hours_24 AS mean_24h
FROM (SELECT *, if(isfinite(value_numeric), value_numeric, NULL) AS v FROM measurements)
WHERE source_type = 'air_quality' AND indicator_code <> 'wd10'
WINDOW series AS (PARTITION BY station_id, indicator_code ORDER BY observed_at),
       hours_8 AS (series RANGE INTERVAL '07:59:59.999999' PRECEDING),
       hours_24 AS (series RANGE INTERVAL '23:59:59.999999' PRECEDING)
QUALIFY row_number() OVER (PARTITION BY station_id, indicator_code, observed_at) = 1
