-- uses: load_range, wind_sectors
WITH wide AS (
    SELECT station_id, observed_at AS t,
           max(value_numeric) FILTER (indicator_code = 'so2') AS so2,
           max(value_numeric) FILTER (indicator_code = 'no2') AS no2,
           max(value_numeric) FILTER (indicator_code = 'co') AS co,
           max(value_numeric) FILTER (indicator_code = 'o3') AS o3,
           max(value_numeric) FILTER (indicator_code = 'pm10') AS pm10,
           max(value_numeric) FILTER (indicator_code = 'pm2_5') AS pm2_5,
           max(value_numeric) FILTER (indicator_code = 'temp') AS temp,
           max(value_numeric) FILTER (indicator_code = 'wd10') AS wd10,
           max(value_numeric) FILTER (indicator_code = 'ws10') AS ws10
    FROM load_range WHERE source_type = 'air_quality' GROUP BY ALL
)
SELECT station_id, t AS observed_at, t::DATE AS date_value, year(t)::INT AS year_number,
       month(t)::INT AS month_number, monthname(t) AS month_name, day(t)::INT AS day_number,
       strftime(t, '%a') AS day_name, isodow(t)::INT AS day_of_week_number,
       hour(t)::INT AS hour_number, so2, no2, co, o3, pm10, pm2_5, temp, wd10, ws10,
       wind_sector, wind_sector_name,
       repeat(' ', 12 - month(t)) || strftime(t, '%b') AS month_short,
       repeat(' ', 7 - isodow(t)) || strftime(t, '%a') AS day_short
FROM wide
LEFT JOIN wind_sectors ON wd10 >= from_degree AND (wd10 < below_degree OR below_degree IS NULL)
