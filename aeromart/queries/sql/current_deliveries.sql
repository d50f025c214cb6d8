-- The last delivered loadable version of each reading.
SELECT * FROM (
    SELECT * REPLACE (coalesce(local_hour_occurrence, 1) AS local_hour_occurrence)
    FROM incoming_rows
)
WHERE COLUMNS(* EXCLUDE (value_numeric)) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_type, station_id, indicator_code, observed_at, local_hour_occurrence
    ORDER BY received_at DESC, row_id DESC) = 1
