-- The flat calendar fields of each measured time.
SELECT t AS observed_at, t::DATE AS date_value, year(t)::INT AS year_number,
       quarter(t)::INT AS quarter_number, month(t)::INT AS month_number, monthname(t) AS month_name,
       repeat(' ', 12 - month(t)) || strftime(t, '%b') AS month_short, day(t)::INT AS day_number,
       hour(t)::INT AS hour_number, week(t)::INT AS iso_week_number,
       isodow(t)::INT AS day_of_week_number, strftime(t, '%a') AS day_name,
       repeat(' ', 7 - isodow(t)) || strftime(t, '%a') AS day_short
FROM (SELECT DISTINCT observed_at AS t FROM measurements)
