WITH centred AS (
    SELECT station_id, indicator_code, observed_at, local_hour_occurrence, value_numeric,
           median(value_numeric) OVER series AS series_median
    FROM measurements
    WHERE source_type = 'air_quality' AND indicator_code <> 'wd10' AND isfinite(value_numeric)
    WINDOW series AS (PARTITION BY station_id, indicator_code)
    QUALIFY count(*) OVER series >= 24
), spread AS (
    SELECT *, median(abs(value_numeric - series_median))
                  OVER (PARTITION BY station_id, indicator_code) AS series_mad
    FROM centred
)
SELECT *, (value_numeric - series_median) / (1.4826 * series_mad) AS score
FROM spread WHERE series_mad > 0 AND abs(score) > 6
