-- uses: dim_indicator
WITH oldest AS (
    SELECT source_type, indicator_code,
           first(indicator_name ORDER BY length(indicator_name) DESC, indicator_name DESC)
               AS old_name
    FROM legacy_measurements GROUP BY ALL
)
SELECT source_type, indicator_code, coalesce(d.indicator_name, old_name) AS indicator_name,
       CASE WHEN old_name IS NULL THEN 'inserted'
            WHEN d.indicator_name IS NULL THEN 'retained'
            WHEN d.indicator_name = old_name THEN 'unchanged' ELSE 'updated' END AS action
FROM oldest FULL JOIN dim_indicator d USING (source_type, indicator_code)
