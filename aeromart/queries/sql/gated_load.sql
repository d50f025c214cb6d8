-- uses: incremental_run, incremental_plan, listed_readings, mart_checks
WITH chosen AS (
    SELECT source_key, p.from_date, p.to_date, target_date
    FROM incremental_run JOIN incremental_plan p USING (source_key)
    WHERE status NOT IN ('load_failed', 'no_work')
), batch AS (
    SELECT * FROM listed_readings JOIN chosen USING (source_key)
    WHERE day BETWEEN from_date AND to_date
), loaded AS (
    SELECT source_type, station_id, indicator_code, indicator_name, observed_at::DATE AS day,
           if(source_type = 'pollen', NULL, (hour(observed_at), local_hour_occurrence)) AS slot,
           CASE source_type WHEN 'air_quality' THEN 'fct_air_quality_hourly'
                            WHEN 'pollen' THEN 'fct_pollen_daily' END AS fact,
           source_type || ':' || station_id IN (SELECT station_key FROM station_register) AS listed
    FROM (
        SELECT * FROM batch
        UNION ALL BY NAME
        SELECT * FROM measurements ANTI JOIN batch
            USING (source_type, station_id, indicator_code, observed_at, local_hour_occurrence)
    )
), fact_keys AS (
    SELECT fact, listed, count(*) AS readings,
           if(source_type = 'pollen', count(DISTINCT indicator_name), count(*)) AS fact_rows
    FROM loaded GROUP BY source_type, station_id, indicator_code, day, slot, fact, listed
), at_gates AS (
    SELECT 1 AS gate_number, * FROM fact_keys
    UNION ALL
    SELECT 2, * FROM fact_keys WHERE fact IS NOT NULL AND listed AND fact_rows = 1
), found(gate_number, model, check_kind, subject, n) AS (
    SELECT gate_number, fact, 'relationships', 'station_key', sum(fact_rows)
    FROM at_gates WHERE NOT listed GROUP BY ALL
    UNION ALL
    SELECT gate_number, fact, 'grain', 'key', count(*)
    FROM at_gates WHERE fact_rows > 1 GROUP BY ALL
    UNION ALL
    SELECT gate_number, 'stage_measurements', 'accepted_values', 'source_type', sum(readings)
    FROM at_gates WHERE fact IS NULL GROUP BY ALL
    UNION ALL
    SELECT unnest([1, 2]), model, check_kind, subject, failures
    FROM mart_checks WHERE model = 'dim_station'
), verdicts AS (
    SELECT gate_number, model, check_kind, subject, coalesce(n, 0)::BIGINT AS failures
    FROM (SELECT unnest([1, 2]) AS gate_number, model, check_kind, subject FROM mart_checks)
    LEFT JOIN found USING (gate_number, model, check_kind, subject)
), moved AS (
    SELECT count(*) AS n FROM chosen ANTI JOIN watermarks
        ON watermark_key = 'incremental:' || source_key AND watermark_date = target_date
)
SELECT *, failures = 0 AS passed,
       (SELECT coalesce(sum(readings), 0) FROM at_gates g WHERE g.gate_number = v.gate_number)
           ::BIGINT AS stored_rows,
       if(max(failures) OVER (PARTITION BY gate_number) = 0, (SELECT n FROM moved), 0)
           AS watermarks_changed
FROM verdicts v
