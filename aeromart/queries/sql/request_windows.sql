-- uses: source_registry, safe_ranges
WITH starts AS (
    SELECT *, from_date + unnest(range(0, day_count, max_window_days))::INT AS window_start
    FROM source_registry JOIN safe_ranges USING (source_key)
    WHERE error IS NULL
)
SELECT source_key,
       (row_number() OVER (PARTITION BY source_key ORDER BY window_start))::INT AS window_index,
       window_start, least(window_start + max_window_days - 1, to_date) AS window_end,
       window_start - 1 AS fetch_start, window_end + 1 AS fetch_end,
       strftime(fetch_start, '%d.%m.%Y') || ',' || strftime(fetch_end, '%d.%m.%Y') AS range_text,
       station_id, api_type, indicator_ids
FROM starts
