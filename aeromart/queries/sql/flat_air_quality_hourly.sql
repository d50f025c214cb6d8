-- uses: measured_hours, wind_sectors
WITH wide AS (
    SELECT station_id, observed_at,
           max(value_numeric) FILTER (indicator_code = 'so2') AS so2,
           max(value_numeric) FILTER (indicator_code = 'no2') AS no2,
           max(value_numeric) FILTER (indicator_code = 'co') AS co,
           max(value_numeric) FILTER (indicator_code = 'o3') AS o3,
           max(value_numeric) FILTER (indicator_code = 'pm10') AS pm10,
           max(value_numeric) FILTER (indicator_code = 'pm2_5') AS pm2_5,
           max(value_numeric) FILTER (indicator_code = 'temp') AS temp,
           max(value_numeric) FILTER (indicator_code = 'wd10') AS wd10,
           max(value_numeric) FILTER (indicator_code = 'ws10') AS ws10,
           max(value_numeric) FILTER (indicator_code = 'hum') AS hum,
           max(value_numeric) FILTER (indicator_code = 'rain') AS rain,
           max(value_numeric) FILTER (indicator_code = 'press') AS press,
           max(value_numeric) FILTER (indicator_code = 'rad') AS rad
    FROM measurements WHERE source_type = 'air_quality' GROUP BY ALL
)
SELECT station_id, observed_at, date_value, year_number, month_number, month_name, day_number,
       day_name, day_of_week_number, hour_number, so2, no2, co, o3, pm10, pm2_5, temp, wd10, ws10,
       wind_sector, wind_sector_name, hum, rain, press, rad, month_short, day_short
FROM wide
JOIN measured_hours USING (observed_at)
LEFT JOIN wind_sectors ON wd10 >= from_degree AND (wd10 < below_degree OR below_degree IS NULL)
