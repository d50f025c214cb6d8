-- uses: hourly_slots
SELECT station_key, date_trunc('month', observed_date)::DATE AS month_start, count(*) AS slot_count,
       count(ws10) AS with_wind_speed,
       count(*) FILTER (wd10 BETWEEN 0 AND 360) AS with_valid_direction,
       count(pm10 + pm2_5) AS with_both_pm, count(hum) AS with_humidity, count(rain) AS with_rain,
       count(ws10 + pm10 + pm2_5 + hum + rain) FILTER (wd10 BETWEEN 0 AND 360) AS passing_all
FROM hourly_slots GROUP BY ALL
