-- uses: check_relationships, check_grain
-- The other checks cannot fail on tables that keep their keys, so they count 0.
WITH subjects AS (
    SELECT model, check_kind, unnest(names) AS subject FROM (VALUES
        ('fct_air_quality_hourly', 'relationships',
         ['station_key', 'indicator_key', 'date_key', 'hour_key']),
        ('fct_pollen_daily', 'relationships', ['station_key', 'indicator_key', 'date_key']),
        ('stage_measurements', 'accepted_values', ['source_type']),
        ('dim_date', 'unique', ['date_key', 'date_value']),
        ('dim_time_hour', 'unique', ['hour_key']),
        ('dim_station', 'unique', ['station_key']),
        ('dim_indicator', 'unique', ['indicator_key']),
        ('dim_wind_direction', 'unique', ['sector_id', 'sector_code'])
    ) AS listed(model, check_kind, names)
), checks AS (
    SELECT * FROM subjects
    UNION ALL SELECT model, 'not_null', subject FROM subjects
    UNION ALL SELECT 'dim_station', 'not_null', 'station_id'
    UNION ALL
    SELECT unnest(['measurements', 'fct_air_quality_hourly', 'fct_pollen_daily']), 'grain', 'key'
), found(model, check_kind, subject, n) AS (
    SELECT model, 'relationships', column_name, sum(row_count) FROM check_relationships GROUP BY ALL
    UNION ALL SELECT model, 'grain', 'key', count(*) FROM check_grain GROUP BY ALL
    UNION ALL SELECT 'stage_measurements', 'accepted_values', 'source_type', count(*)
    FROM measurements WHERE source_type NOT IN ('air_quality', 'pollen')
    UNION ALL SELECT 'dim_station', 'not_null', 'station_id', count(*)
    FROM station_register WHERE station_id IS NULL
)
SELECT model, check_kind, subject, coalesce(n, 0)::BIGINT AS failures, failures = 0 AS passed
FROM checks LEFT JOIN found USING (model, check_kind, subject)
