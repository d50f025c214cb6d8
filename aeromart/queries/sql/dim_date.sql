SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date_value, year(d)::INT AS year_number,
       quarter(d)::INT AS quarter_number, month(d)::INT AS month_number,
       monthname(d) AS month_name, strftime(d, '%b') AS month_short, day(d)::INT AS day_number,
       week(d)::INT AS iso_week_number, isodow(d)::INT AS day_of_week_number,
       dayname(d) AS day_name, strftime(d, '%a') AS day_short
FROM (SELECT DISTINCT observed_at::DATE AS d FROM measurements)
