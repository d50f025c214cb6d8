-- uses: configured_sources, blocked_days
WITH days AS (
    SELECT *, unnest(range(DATE '2020-01-01', DATE '2026-03-13', INTERVAL 1 DAY))::DATE AS day
    FROM configured_sources
), numbered AS (
    SELECT source_key, day,
           day - (row_number() OVER (PARTITION BY source_key ORDER BY day))::INT AS stretch
    FROM days ANTI JOIN blocked_days USING (source_type, station_id, day)
)
SELECT source_key, min(day) AS from_date, max(day) AS to_date, count(*)::INT AS day_count
FROM numbered GROUP BY source_key, stretch
