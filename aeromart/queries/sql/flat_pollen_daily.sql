SELECT station_id, observed_at, observed_at::DATE AS observed_date, indicator_code, indicator_name,
       value_numeric
FROM measurements WHERE source_type = 'pollen'
