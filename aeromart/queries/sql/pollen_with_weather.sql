-- uses: fct_pollen_daily, air_quality_hourly
WITH pollen AS (
    SELECT city_name, observed_date, indicator_code, max(value_numeric) AS pollen_max,
           count(DISTINCT station_key) AS pollen_stations
    FROM fct_pollen_daily JOIN station_register USING (station_key)
    WHERE city_name IS NOT NULL GROUP BY ALL
)
SELECT pollen.*, count(hour_key) AS air_slots, max(temp) FILTER (isfinite(temp)) AS temp_max,
       avg(ws10) FILTER (isfinite(ws10)) AS ws10_mean,
       avg(pm10) FILTER (isfinite(pm10)) AS pm10_mean
FROM pollen LEFT JOIN air_quality_hourly USING (city_name, observed_date) GROUP BY ALL
