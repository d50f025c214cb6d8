SELECT * FROM measurements
UNION ALL BY NAME
SELECT * FROM (SELECT *, 1 AS local_hour_occurrence FROM legacy_measurements)
ANTI JOIN measurements
    USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
