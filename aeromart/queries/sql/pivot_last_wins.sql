-- uses: repair_staggered
WITH last_elements AS (
    SELECT * FROM repair_staggered
    QUALIFY position = max(position) OVER (PARTITION BY payload_id, observed_at, indicator_code)
)
SELECT payload_id, station_id, observed_at,
       max(value_numeric) FILTER (indicator_code = 'so2') AS so2,
       max(value_numeric) FILTER (indicator_code = 'no2') AS no2,
       max(value_numeric) FILTER (indicator_code = 'co') AS co,
       max(value_numeric) FILTER (indicator_code = 'o3') AS o3,
       max(value_numeric) FILTER (indicator_code = 'pm10') AS pm10,
       max(value_numeric) FILTER (indicator_code = 'pm2_5') AS pm2_5,
       max(value_numeric) FILTER (indicator_code = 'temp') AS temp,
       max(value_numeric) FILTER (indicator_code = 'wd10') AS wd10,
       max(value_numeric) FILTER (indicator_code = 'ws10') AS ws10
FROM last_elements GROUP BY ALL
