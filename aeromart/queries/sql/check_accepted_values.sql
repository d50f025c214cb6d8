SELECT *, count(*) AS row_count FROM (
    SELECT 'measurements' AS table_name, source_type FROM measurements
    UNION ALL SELECT 'incoming_rows', source_type FROM incoming_rows
) WHERE source_type NOT IN ('air_quality', 'pollen') GROUP BY ALL
