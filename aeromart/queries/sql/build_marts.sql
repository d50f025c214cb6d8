-- uses: mart_checks, hourly_slots
WITH sizes(tables, views, row_count) AS (
    SELECT ['dim_station'], []::VARCHAR[], count(*) FROM station_register
    UNION ALL SELECT ['dim_indicator'], [], count(*) FROM dim_indicator
    UNION ALL SELECT ['dim_date'], [], count(*) FROM dim_date
    UNION ALL SELECT ['dim_time_hour'], [], 24
    UNION ALL SELECT ['dim_wind_direction'], [], 8
    UNION ALL SELECT ['fct_pollen_daily'], ['pollen_rollup', 'pollen_daily'], count(*)
    FROM fct_pollen_daily
    UNION ALL SELECT ['fct_air_quality_hourly'], ['air_quality_profile'], count(*)
    FROM fct_air_quality_hourly
    UNION ALL SELECT [], ['hourly_slots', 'air_quality_hourly'], count(*) FROM hourly_slots
    UNION ALL
    SELECT [], ['stage_measurements', 'measurements_long', 'measurements_long_alias'], count(*)
    FROM measurements
), models AS (
    SELECT unnest(tables) AS model, 'table' AS kind, row_count FROM sizes
    UNION ALL SELECT unnest(views), 'view', row_count FROM sizes
)
SELECT model, kind, row_count, count(*) FILTER (NOT passed) AS failed_checks
FROM models LEFT JOIN mart_checks USING (model) GROUP BY ALL
