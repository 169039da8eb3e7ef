-- Headers and their lines per calendar year and week (week 1 holds 1 January; Sundays start weeks).
WITH h AS (
  SELECT order_id, CAST(year(order_date) AS INTEGER) AS calendar_year,
         CAST((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) + 1 - 2) // 7 + 1 AS INTEGER) AS week_of_year
  FROM order_headers
), n AS (
  SELECT order_id, COUNT(*) AS n FROM order_lines GROUP BY order_id
)
SELECT calendar_year, week_of_year, COUNT(*) AS order_count, CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS line_count
FROM h LEFT JOIN n ON n.order_id = h.order_id
GROUP BY 1, 2
