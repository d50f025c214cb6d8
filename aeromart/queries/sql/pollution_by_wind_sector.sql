-- uses: hourly_slots, wind_sectors
SELECT station_key, wind_sector, count(*) AS slot_count,
       count(*) / sum(count(*)) OVER (PARTITION BY station_key) AS slot_share,
       avg(pm10) FILTER (isfinite(pm10)) AS pm10_mean,
       avg(pm2_5) FILTER (isfinite(pm2_5)) AS pm2_5_mean,
       avg(no2) FILTER (isfinite(no2)) AS no2_mean,
       avg(so2) FILTER (isfinite(so2)) AS so2_mean
FROM hourly_slots
LEFT JOIN wind_sectors ON wd10 >= from_degree AND (wd10 < below_degree OR below_degree IS NULL)
WHERE wd10 BETWEEN 0 AND 360
GROUP BY station_key, wind_sector
