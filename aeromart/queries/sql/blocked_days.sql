-- Each source's blocked dates, one per row.
SELECT DISTINCT source_type, station_id, unnest(blocked_dates) AS day FROM source_settings
