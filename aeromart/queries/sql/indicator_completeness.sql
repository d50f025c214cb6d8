SELECT source_type, station_id, indicator_code, count(*) AS row_count,
       if(source_type = 'pollen', 'daily', 'hourly') AS expected_grain,
       round(epoch(max(observed_at) - min(observed_at)) / if(source_type = 'pollen', 86400, 3600))
           ::BIGINT + 1 AS expected_rows,
       greatest(expected_rows - row_count, 0) AS missing_rows,
       (round(10000 * missing_rows / expected_rows) / 100)::DECIMAL(5, 2) AS missing_pct,
       count(*) - count(value_numeric) AS null_value_rows,
       (round(10000 * null_value_rows / row_count) / 100)::DECIMAL(5, 2) AS null_value_pct,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM measurements GROUP BY source_type, station_id, indicator_code
