-- uses: indicator_completeness
SELECT * FROM indicator_completeness ORDER BY source_type, station_id, indicator_code LIMIT 500
