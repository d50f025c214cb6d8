-- uses: upsert_measurements, current_deliveries
WITH air AS (
    SELECT *, observed_at::DATE AS observed_date FROM upsert_measurements
    WHERE source_type = 'air_quality'
), days AS (
    SELECT station_id, indicator_code, observed_date, count(*) AS n,
           count(DISTINCT hour(observed_at)) AS h,
           CASE WHEN day(observed_date) <= 24 OR isodow(observed_date) < 7 THEN 24
                WHEN month(observed_date) = 3 THEN 23
                WHEN month(observed_date) = 10 THEN 25 ELSE 24 END AS expected
    FROM air GROUP BY 1, 2, 3
), touched AS (
    SELECT DISTINCT station_id, indicator_code, observed_at::DATE AS observed_date, true AS found
    FROM current_deliveries WHERE source_type = 'air_quality'
)
SELECT 'air_quality:' || station_id AS station_key,
       'air_quality:' || indicator_code AS indicator_key, observed_at,
       strftime(observed_at, '%Y%m%d')::INT AS date_key, hour(observed_at)::INT AS hour_key,
       local_hour_occurrence AS hour_occurrence_in_day,
       row_number() OVER (PARTITION BY station_id, indicator_code, observed_date
                          ORDER BY observed_at, local_hour_occurrence) - 1 AS slot_sequence_in_day,
       value_numeric, extracted_at, n AS measurements_in_day, h AS distinct_clock_hours_in_day,
       n = expected AND h = least(expected, 24) AS is_complete_day_series,
       n > h OR h < 24 AS has_repeated_or_skipped_clock_hour, found IS NOT NULL AS is_touched
FROM air
JOIN days USING (station_id, indicator_code, observed_date)
LEFT JOIN touched USING (station_id, indicator_code, observed_date)
