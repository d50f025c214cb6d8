-- uses: hourly_slots
SELECT station_key, isodow(observed_date)::INT AS day_of_week_number, hour_key AS hour_number,
       strftime(observed_date, '%u - %a') AS day_label,
       repeat(' ', 7 - isodow(observed_date)) || strftime(observed_date, '%a') AS day_short,
       printf('%02d:00', hour_key) AS hour_label, count(*) AS slot_count,
       avg(pm10) FILTER (isfinite(pm10)) AS pm10_mean,
       avg(pm2_5) FILTER (isfinite(pm2_5)) AS pm2_5_mean,
       avg(no2) FILTER (isfinite(no2)) AS no2_mean,
       avg(o3) FILTER (isfinite(o3)) AS o3_mean
FROM hourly_slots GROUP BY ALL
