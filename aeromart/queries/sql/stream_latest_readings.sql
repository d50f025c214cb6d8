WITH latest AS (
    SELECT DISTINCT ON (source_type, station_id, indicator_code)
           source_type, station_id, indicator_code, observed_at, local_hour_occurrence,
           value_numeric
    FROM measurements WHERE value_numeric IS NOT NULL
    ORDER BY observed_at DESC, local_hour_occurrence DESC
), seen AS (
    SELECT source_type, station_id, indicator_code, count(*) AS rows_seen,
           max(observed_at) AS last_reported_at
    FROM measurements GROUP BY ALL
)
SELECT * FROM seen LEFT JOIN latest USING (source_type, station_id, indicator_code)
