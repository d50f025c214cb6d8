-- uses: fct_air_quality_hourly, fct_pollen_daily, dim_indicator, dim_date
WITH keyed(model, station_key, indicator_key, date_key) AS (
    SELECT 'fct_air_quality_hourly', station_key, indicator_key, date_key
    FROM fct_air_quality_hourly
    UNION ALL SELECT 'fct_pollen_daily', station_key, indicator_key, date_key FROM fct_pollen_daily
    UNION ALL
    SELECT 'incoming_rows', source_type || ':' || station_id, source_type || ':' || indicator_code,
           strftime(observed_at, '%Y%m%d')::INT
    FROM incoming_rows
), orphans(model, column_name, missing_key) AS (
    SELECT model, 'station_key', station_key
    FROM keyed ANTI JOIN station_register USING (station_key)
    UNION ALL SELECT model, 'indicator_key', indicator_key
    FROM keyed ANTI JOIN dim_indicator USING (indicator_key)
    UNION ALL SELECT model, 'date_key', date_key::VARCHAR
    FROM keyed ANTI JOIN dim_date USING (date_key)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
