-- uses: stitch_windows
WITH pairs AS (
    SELECT source_type, station_id, indicator_code, m.extracted_at IS NOT NULL AS is_stored,
           m.value_numeric AS old, s.value_numeric AS new,
           m.source_row_hash = s.source_row_hash AS same_hash
    FROM stitch_windows s LEFT JOIN measurements m
        USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
)
SELECT source_type, station_id, indicator_code,
       count(*) FILTER (NOT is_stored) AS new_rows,
       count(*) FILTER (is_stored AND old IS NULL AND new IS NOT NULL) AS filled_rows,
       count(*) FILTER (old IS NOT NULL AND new IS NULL) AS withdrawn_rows,
       count(*) FILTER (old <> new) AS corrected_rows,
       count(*) FILTER (old IS NOT DISTINCT FROM new AND same_hash) AS unchanged_rows,
       count(*) FILTER (old IS NOT DISTINCT FROM new AND NOT same_hash) AS respelled_rows
FROM pairs GROUP BY ALL
