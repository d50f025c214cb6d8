-- uses: offered_readings
SELECT source_type, station_id, observed_at, local_hour_occurrence, indicator_code, indicator_name,
       value_numeric, source_row_hash, payload_id, count(*) OVER same_key - 1 AS replaced_rows
FROM offered_readings
WINDOW same_key AS (
    PARTITION BY source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, payload_id DESC) = 1
