-- uses: hourly_slots, wind_sectors
SELECT station_key,
       CASE WHEN month(observed_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(observed_date) <= 5 THEN 'Spring'
            WHEN month(observed_date) <= 8 THEN 'Summer' ELSE 'Autumn' END AS season,
       count(wd10 + ws10) AS wind_slots,
       avg(ws10) FILTER (wind_sector = 'N') AS ws10_avg_n,
       avg(ws10) FILTER (wind_sector = 'NE') AS ws10_avg_ne,
       avg(ws10) FILTER (wind_sector = 'E') AS ws10_avg_e,
       avg(ws10) FILTER (wind_sector = 'SE') AS ws10_avg_se,
       avg(ws10) FILTER (wind_sector = 'S') AS ws10_avg_s,
       avg(ws10) FILTER (wind_sector = 'SW') AS ws10_avg_sw,
       avg(ws10) FILTER (wind_sector = 'W') AS ws10_avg_w,
       avg(ws10) FILTER (wind_sector = 'NW') AS ws10_avg_nw
FROM hourly_slots
LEFT JOIN wind_sectors ON wd10 >= from_degree AND (wd10 < below_degree OR below_degree IS NULL)
GROUP BY ALL
