WITH levels AS (
    SELECT station_id, indicator_code, date_trunc('hour', observed_at) AS hour,
           avg(value_numeric) AS level
    FROM measurements
    WHERE source_type = 'air_quality' AND indicator_code IN ('no2', 'pm10', 'o3')
      AND isfinite(value_numeric)
    GROUP BY ALL
), ozone AS (
    SELECT station_id, indicator_code, own.hour, avg(earlier.level) AS level
    FROM levels own JOIN levels earlier USING (station_id, indicator_code)
    WHERE indicator_code = 'o3' AND earlier.hour BETWEEN own.hour - INTERVAL 7 HOUR AND own.hour
    GROUP BY ALL HAVING count(*) >= 6
), figures AS (
    SELECT station_id, indicator_code, hour::DATE AS day, level AS figure, 200 AS allowed
    FROM levels WHERE indicator_code = 'no2'
    UNION ALL
    SELECT station_id, indicator_code, hour::DATE, avg(level), 50
    FROM levels WHERE indicator_code = 'pm10' GROUP BY ALL HAVING count(*) >= 18
    UNION ALL
    SELECT station_id, indicator_code, hour::DATE, max(level), 120
    FROM ozone GROUP BY ALL HAVING count(*) >= 18
), years AS (
    SELECT station_id, indicator_code, year(hour)::INT AS year_number, count(*) AS hour_count,
           avg(level) AS annual_mean
    FROM levels GROUP BY ALL
)
SELECT years.*, count(figure) AS judged_periods, max(figure) AS peak_value,
       count(*) FILTER (figure > allowed + 1e-9) AS exceedances
FROM years LEFT JOIN (SELECT *, year(day) AS year_number FROM figures)
    USING (station_id, indicator_code, year_number)
GROUP BY ALL
