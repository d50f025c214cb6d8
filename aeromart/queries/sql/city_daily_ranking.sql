-- uses: clock_profile
WITH station_days AS (
    SELECT observed_date, city_name, station_key, avg(value_numeric) AS day_mean
    FROM clock_profile JOIN station_register USING (station_key)
    WHERE indicator_code = 'pm10' AND is_complete_day_series AND isfinite(value_numeric)
      AND city_name IS NOT NULL
    GROUP BY ALL
)
SELECT observed_date, city_name,
       (row_number() OVER (PARTITION BY observed_date
                           ORDER BY round(avg(day_mean), 9) DESC, city_name))::INT AS city_rank,
       count(*) AS station_count, avg(day_mean) AS pm10_mean
FROM station_days GROUP BY observed_date, city_name QUALIFY city_rank <= 10
