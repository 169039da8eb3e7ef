-- Products whose mean line total, rounded half up to 8 decimals, beats the mean over all lines.
WITH t AS (
  SELECT product_id, CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(30,4)) AS total
  FROM order_lines
), g AS (
  SELECT product_id, CAST(SUM(total) * 10000 AS HUGEINT) AS s, COUNT(total) AS n, COUNT(*) AS line_count
  FROM t GROUP BY product_id
), a AS (
  SELECT product_id, line_count,
         CASE WHEN n > 0 THEN SIGN(s) * ((2 * ABS(s) * 10000 + n) // (2 * n)) END AS avg8
  FROM g
), o AS (
  SELECT SIGN(SUM(s)) * ((2 * ABS(SUM(s)) * 10000 + SUM(n)) // (2 * SUM(n))) AS overall8 FROM g
)
SELECT a.product_id, p.product_name,
       CAST(CAST(a.avg8 AS DOUBLE) / 100000000 AS DECIMAL(34,8)) AS average_total,
       a.line_count
FROM a JOIN o ON a.avg8 > o.overall8
JOIN products p ON p.product_id = a.product_id
