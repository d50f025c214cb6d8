WITH changes AS (
    SELECT *, make_date(year(observed_at), 3, 31) AS march_end,
           make_date(year(observed_at), 10, 31) AS october_end,
           march_end - dayofweek(march_end)::INT + INTERVAL 3 HOUR AS spring,
           october_end - dayofweek(october_end)::INT + INTERVAL 3 HOUR AS autumn,
           CASE date_trunc('hour', observed_at)
               WHEN spring THEN 'skipped'
               WHEN autumn THEN if(local_hour_occurrence = 1, 'repeated_first', 'repeated_second')
               ELSE 'regular' END AS clock_state,
           CASE clock_state WHEN 'repeated_first' THEN 3 WHEN 'repeated_second' THEN 2
               WHEN 'regular' THEN if(observed_at BETWEEN spring AND autumn, 3, 2) END AS ahead
    FROM measurements WHERE source_type = 'air_quality'
)
SELECT station_id, indicator_code, observed_at, local_hour_occurrence,
       (observed_at || '+0' || ahead)::TIMESTAMPTZ AS observed_at_utc, clock_state, value_numeric
FROM changes
