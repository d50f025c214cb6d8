-- Each source of the settings, once.
SELECT DISTINCT source_type || '_station_' || station_id AS source_key, source_type, station_id
FROM source_settings
