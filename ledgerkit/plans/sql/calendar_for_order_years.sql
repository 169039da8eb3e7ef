-- One calendar row per day of every year holding an order date.
WITH y AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS y FROM order_headers WHERE order_date IS NOT NULL),
d AS (
  SELECT CAST(gs AS DATE) AS d
  FROM y, generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY) AS s(gs)
)
SELECT d AS date,
  CAST(year(d) AS INTEGER) AS calendar_year, CAST(month(d) AS INTEGER) AS calendar_month,
  CAST(day(d) AS INTEGER) AS calendar_day, dayname(d) AS day_name, left(dayname(d), 3) AS day_name_short,
  CAST(dayofweek(d) + 1 AS INTEGER) AS day_num_in_week, CAST(day(d) AS INTEGER) AS day_num_in_month,
  CAST(dayofyear(d) AS INTEGER) AS day_num_in_year,
  CAST(day(d) AS VARCHAR) || CASE WHEN day(d) IN (11, 12, 13) THEN 'th'
       WHEN day(d) % 10 = 1 THEN 'st' WHEN day(d) % 10 = 2 THEN 'nd' WHEN day(d) % 10 = 3 THEN 'rd'
       ELSE 'th' END AS day_suffix,
  CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_year,
  CAST(month(d) AS INTEGER) AS fiscal_period, CAST(quarter(d) AS INTEGER) AS fiscal_quarter,
  CAST(year(d) AS INTEGER) AS fiscal_year, strftime(d, '%Y%m') AS fiscal_year_period
FROM d
