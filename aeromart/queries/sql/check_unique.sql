WITH cells(table_name, column_name, repeated_value) AS (
    SELECT 'station_register', 'station_key', station_key FROM station_register
    UNION ALL SELECT 'station_register', 'site_code', site_code FROM station_register
    UNION ALL SELECT 'incoming_rows', 'row_id', row_id::VARCHAR FROM incoming_rows
    UNION ALL SELECT 'incoming_rows', 'source_row_hash', source_row_hash FROM incoming_rows
    UNION ALL SELECT 'measurements', 'source_row_hash', source_row_hash FROM measurements
)
SELECT *, count(*) AS row_count FROM cells WHERE repeated_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
