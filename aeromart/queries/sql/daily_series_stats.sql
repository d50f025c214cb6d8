-- uses: stage_measurements
SELECT station_key, indicator_key, observed_date,
       month(observed_date) = 3 AND day(observed_date) > 24 AND isodow(observed_date) = 7
           AS is_spring_forward_day,
       month(observed_date) = 10 AND day(observed_date) > 24 AND isodow(observed_date) = 7
           AS is_autumn_fallback_day,
       is_spring_forward_day OR is_autumn_fallback_day AS is_expected_dst_transition_day,
       count(*) AS measurements_in_day,
       count(DISTINCT observed_clock_hour) AS distinct_clock_hours_in_day,
       CASE WHEN is_spring_forward_day THEN 23 WHEN is_autumn_fallback_day THEN 25 ELSE 24 END
           AS expected_measurements_in_day,
       if(is_spring_forward_day, 23, 24) AS expected_distinct_clock_hours_in_day,
       measurements_in_day = expected_measurements_in_day
           AND distinct_clock_hours_in_day = expected_distinct_clock_hours_in_day
           AS is_complete_day_series,
       measurements_in_day > distinct_clock_hours_in_day AS has_repeated_clock_hour,
       distinct_clock_hours_in_day < 24 AS has_missing_clock_hour,
       has_repeated_clock_hour OR has_missing_clock_hour AS has_repeated_or_skipped_clock_hour,
       NOT is_complete_day_series AS has_unexpected_clock_pattern
FROM stage_measurements WHERE source_type = 'air_quality'
GROUP BY station_key, indicator_key, observed_date
