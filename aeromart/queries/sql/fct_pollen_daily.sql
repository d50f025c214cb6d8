-- uses: stage_measurements
SELECT station_key, indicator_key, date_key, source_type, station_id, observed_date,
       max(observed_at) AS observed_at, indicator_code, indicator_name,
       max(value_numeric) AS value_numeric, count(*) AS measurements_in_day,
       max(extracted_at) AS extracted_at
FROM stage_measurements WHERE source_type = 'pollen' GROUP BY ALL
