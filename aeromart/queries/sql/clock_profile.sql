-- uses: stage_measurements, daily_series_stats
SELECT station_key, indicator_key, date_key, observed_clock_hour AS hour_key,
       local_hour_occurrence AS hour_occurrence_in_day,
       row_number() OVER (PARTITION BY station_key, indicator_key, observed_date
                          ORDER BY observed_at, local_hour_occurrence) - 1 AS slot_sequence_in_day,
       source_type, station_id, observed_date, observed_at, observed_at_local, observed_clock_hour,
       source_timezone_name, indicator_code, value_numeric, source_row_hash, extracted_at,
       d.* EXCLUDE (station_key, indicator_key, observed_date), indicator_name
FROM stage_measurements JOIN daily_series_stats d USING (station_key, indicator_key, observed_date)
WHERE source_type = 'air_quality'
