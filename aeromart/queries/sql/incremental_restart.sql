-- uses: incremental_run, listed_readings
WITH due AS (
    SELECT r.* FROM listed_readings r JOIN incremental_run USING (source_key)
    WHERE day BETWEEN from_date AND to_date
), stored AS (
    SELECT source_type, station_id, indicator_code, indicator_name, observed_at FROM due
    UNION ALL
    SELECT source_type, station_id, indicator_code, indicator_name, observed_at FROM measurements
    ANTI JOIN due USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
), facts AS (
    SELECT source_type || '_station_' || station_id AS source_key,
           count(*) FILTER (source_type = 'air_quality')
           + count(DISTINCT (indicator_code, indicator_name, observed_at::DATE))
               FILTER (source_type = 'pollen') AS row_count
    FROM stored GROUP BY source_key
)
SELECT source_key, from_date, status, stored_rows, rows_upserted AS reloaded_rows,
       0::BIGINT AS leftover_rows, coalesce(row_count, 0) AS fact_rows, watermark_date
FROM incremental_run LEFT JOIN facts USING (source_key)
