WITH days AS (
    SELECT station_id, indicator_code, year(observed_at)::INT AS year_number,
           observed_at::DATE AS day, max(value_numeric) AS grains
    FROM measurements WHERE source_type = 'pollen' AND isfinite(value_numeric)
    GROUP BY ALL HAVING grains > 0
), summed AS (
    SELECT *, sum(grains::DECIMAL(30, 6)) OVER one_year AS total,
           sum(grains::DECIMAL(30, 6)) OVER (one_year ORDER BY day) AS running
    FROM days WINDOW one_year AS (PARTITION BY station_id, indicator_code, year_number)
)
SELECT station_id, indicator_code, year_number, count(*) AS pollen_days,
       sum(grains) AS annual_total,
       min(day) FILTER (running >= 0.05 * total) AS season_start,
       min(day) FILTER (running >= 0.95 * total) AS season_end,
       max(grains) AS peak_value, first(day ORDER BY grains DESC, day) AS peak_date
FROM summed GROUP BY ALL
