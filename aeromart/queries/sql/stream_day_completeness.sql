-- uses: current_deliveries
WITH days AS (
    SELECT station_id, indicator_code, observed_at::DATE AS observed_date, count(*) AS n,
           count(DISTINCT hour(observed_at)) AS h, max(received_at) AS last_received_at,
           CASE WHEN day(observed_date) <= 24 OR isodow(observed_date) < 7 THEN 24
                WHEN month(observed_date) = 3 THEN 23
                WHEN month(observed_date) = 10 THEN 25 ELSE 24 END AS expected
    FROM current_deliveries WHERE source_type = 'air_quality' GROUP BY 1, 2, 3
)
SELECT station_id, indicator_code, observed_date, n AS measurements_in_day,
       h AS distinct_clock_hours_in_day, expected AS expected_measurements_in_day,
       least(expected, 24) AS expected_distinct_clock_hours_in_day,
       n = expected AND h = least(expected, 24) AS is_complete_day_series,
       n > h AS has_repeated_clock_hour, h < 24 AS has_missing_clock_hour, last_received_at
FROM days
