WITH cells AS (
    SELECT row_id, unnest([
        if(source_type IS NULL, 'source_type', NULL),
        if(station_id IS NULL, 'station_id', NULL),
        if(observed_at IS NULL, 'observed_at', NULL),
        if(local_hour_occurrence IS NULL, 'local_hour_occurrence', NULL),
        if(indicator_code IS NULL, 'indicator_code', NULL),
        if(source_row_hash IS NULL, 'source_row_hash', NULL)]) AS column_name
    FROM incoming_rows
)
SELECT *, count(*) AS row_count FROM cells WHERE column_name IS NOT NULL GROUP BY ALL
