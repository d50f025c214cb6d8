-- uses: incremental_plan, source_registry, listed_readings, run_payloads
WITH numbered AS (
    SELECT source_key, source_type, station_id, error, has_work, from_date AS first_date,
           unnest(range(1, greatest(DATE '2026-03-12' - from_date, 0) // 31 + 2))::INT
               AS round_number
    FROM incremental_plan JOIN source_registry USING (source_key)
), steps AS (
    SELECT *, first_date + 31 * (round_number - 1) AS from_date,
           least(from_date + 30, DATE '2026-03-12') AS to_date
    FROM numbered
), versions AS (
    SELECT s.source_key, round_number, r.source_type, r.station_id, indicator_code, observed_at,
           local_hour_occurrence, indicator_name, true AS is_loaded, day >= from_date AS is_new
    FROM steps s JOIN listed_readings r
        ON r.source_key = s.source_key AND day BETWEEN first_date AND to_date
    UNION ALL
    SELECT source_key, round_number, source_type, station_id, indicator_code, observed_at,
           local_hour_occurrence, indicator_name, false, false
    FROM steps JOIN measurements USING (source_type, station_id)
), stored AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY source_key, round_number, indicator_code, observed_at, local_hour_occurrence
        ORDER BY is_loaded DESC) = 1
), counted AS (
    SELECT source_key, round_number, count(*) FILTER (is_new) AS new_rows, count(*) AS all_rows,
           bool_or(source_type IN ('air_quality', 'pollen') AND source_type || ':' || station_id
                   NOT IN (SELECT station_key FROM station_register))
           OR count(*) FILTER (source_type = 'air_quality') > count(
               DISTINCT (indicator_code, date_trunc('hour', observed_at), local_hour_occurrence))
           OR count(DISTINCT (indicator_code, observed_at::DATE, indicator_name))
               FILTER (source_type = 'pollen') > count(DISTINCT (indicator_code, observed_at::DATE))
               AS fails_checks
    FROM stored GROUP BY source_key, round_number
), judged AS (
    SELECT *,
           CASE WHEN NOT has_work THEN 'no_work'
                WHEN error IS NOT NULL OR EXISTS (
                    SELECT 1 FROM run_payloads p
                    WHERE p.source_key = s.source_key AND NOT succeeded
                      AND window_start <= to_date AND window_end >= from_date) THEN 'load_failed'
                WHEN fails_checks THEN 'checks_failed'
                ELSE 'advanced' END AS status
    FROM steps s LEFT JOIN counted USING (source_key, round_number)
)
SELECT source_key, round_number, from_date, to_date, coalesce(new_rows, 0) AS rows_upserted,
       coalesce(all_rows, 0) AS stored_rows, status,
       CASE WHEN status = 'advanced' THEN least(to_date, DATE '2026-03-11')
            WHEN round_number > 1 THEN from_date - 1
            ELSE w.watermark_date END AS watermark_date
FROM judged LEFT JOIN watermarks w ON watermark_key = 'incremental:' || source_key
QUALIFY count(*) FILTER (status <> 'advanced') OVER (
    PARTITION BY source_key ORDER BY round_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
