WITH levels AS (
    SELECT station_id, date_trunc('hour', observed_at) AS t,
           max(value_numeric) FILTER (isfinite(value_numeric)) AS level
    FROM measurements WHERE source_type = 'air_quality' AND indicator_code = 'pm10' GROUP BY ALL
), linked AS (
    SELECT *, lag(level) OVER in_order > 50 AND (
                  lag(t) OVER in_order = t - INTERVAL 1 HOUR
                  OR lag(t) OVER in_order = t - INTERVAL 2 HOUR
                     AND month(t) = 3 AND day(t) > 24 AND isodow(t) = 7 AND hour(t) = 4) AS goes_on
    FROM levels WINDOW in_order AS (PARTITION BY station_id ORDER BY t)
), spells AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY station_id ORDER BY t) AS spell
    FROM linked WHERE level > 50
)
SELECT station_id, min(t) AS first_hour, max(t) AS last_hour, count(*) AS hour_count,
       max(level) AS peak_value, first(t ORDER BY level DESC, t) AS peak_hour
FROM spells GROUP BY station_id, spell HAVING count(*) >= 3
