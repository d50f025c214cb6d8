WITH collapsed AS (
    SELECT source_type, station_id, indicator_code, observed_at, max(value_numeric) AS new,
           count(*) AS n
    FROM measurements GROUP BY ALL
)
SELECT source_type, station_id, indicator_code,
       count(*) FILTER (n IS NULL) AS legacy_only,
       count(*) FILTER (extracted_at IS NULL) AS current_only,
       count(extracted_at) FILTER (n > 0 AND value_numeric IS NOT DISTINCT FROM new) AS equal_values,
       count(extracted_at) FILTER (n > 0 AND value_numeric IS DISTINCT FROM new) AS different_values,
       max(abs(value_numeric - new)) AS max_abs_difference,
       coalesce(sum(n - 1), 0)::BIGINT AS collapsed_rows
FROM legacy_measurements
FULL JOIN collapsed USING (source_type, station_id, indicator_code, observed_at)
GROUP BY ALL
