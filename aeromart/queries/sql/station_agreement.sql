WITH readings AS (
    SELECT city_name, m.* FROM measurements m
    JOIN station_register ON station_key = 'air_quality:' || m.station_id
    WHERE m.source_type = 'air_quality' AND indicator_code <> 'wd10' AND isfinite(value_numeric)
      AND city_name IS NOT NULL
), compared AS (
    SELECT city_name, station_id, indicator_code, value_numeric AS own,
           avg(value_numeric) OVER (
               PARTITION BY city_name, indicator_code, observed_at, local_hour_occurrence
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rest
    FROM readings
)
SELECT city_name, station_id, indicator_code, count(*) AS shared_readings,
       if(max(own) > min(own) AND max(rest) - min(rest) > 1e-9, corr(own, rest), NULL)
           AS correlation,
       avg(own - rest) AS mean_difference, avg(abs(own - rest)) AS mean_abs_difference
FROM compared WHERE rest IS NOT NULL GROUP BY ALL HAVING count(*) >= 24
