WITH present AS (
    SELECT DISTINCT source_type, station_id, indicator_code,
           date_trunc(if(source_type = 'pollen', 'day', 'hour'), observed_at) AS first_after,
           if(source_type = 'pollen', INTERVAL 1 DAY, INTERVAL 1 HOUR) AS step
    FROM measurements
), neighbours AS (
    SELECT *, lag(first_after) OVER (
        PARTITION BY source_type, station_id, indicator_code ORDER BY first_after) AS last_before
    FROM present
), absent AS (
    SELECT *, unnest(range(last_before + step, first_after, step)) AS t FROM neighbours
)
SELECT source_type, station_id, indicator_code, last_before, first_after,
       count(*) AS missing_periods
FROM absent WHERE NOT (month(t) = 3 AND day(t) > 24 AND isodow(t) = 7 AND hour(t) = 3)
GROUP BY ALL
