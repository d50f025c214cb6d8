-- uses: configured_sources, station_catalog
SELECT source_key, source_type, station_id,
       if(source_type = 'pollen', 'POLLEN', 'INDICATOR') AS api_type,
       if(source_type = 'pollen', 365, 300) AS max_window_days,
       1 AS padding_days, station_name, site_code, indicator_ids,
       if(station_name IS NULL, 'station_not_found', NULL) AS error
FROM configured_sources LEFT JOIN station_catalog USING (station_id)
