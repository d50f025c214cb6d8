-- uses: run_payloads, sound_elements
WITH spans AS (
    SELECT p.batch_id, p.source_type, p.station_id, p.window_start, p.window_end,
           min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
           min(compared_at) > p.window_start AS starts_late,
           max(compared_at) < p.window_end + INTERVAL (if(p.source_type = 'pollen', 0, 23)) HOUR
               AS ends_early
    FROM run_payloads p LEFT JOIN sound_elements e ON e.payload_id = p.payload_id AND place = 'kept'
    WHERE succeeded
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (starts_late, ends_early),
       CASE WHEN first_observed_at IS NULL THEN 'empty'
            WHEN starts_late THEN if(ends_early, 'missing_both', 'missing_start')
            ELSE if(ends_early, 'missing_end', 'covered') END AS verdict
FROM spans
