-- Products with refused calls, what was refused, and the opening stock that would have met all calls.
WITH RECURSIVE calls AS (
  SELECT a.seq, a.product_id, a.quantity, p.units_in_stock AS s0,
         row_number() OVER (PARTITION BY a.product_id ORDER BY a.seq) AS rn
  FROM order_actions a JOIN products p ON p.product_id = a.product_id
  WHERE a.action = 'place' AND p.units_in_stock IS NOT NULL
), walk(product_id, rn, stock, seq, accepted, qty) AS (
  SELECT DISTINCT product_id, CAST(0 AS BIGINT), CAST(s0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT) FROM calls
  UNION ALL
  SELECT c.product_id, c.rn,
         CASE WHEN c.quantity IS NOT NULL AND w.stock >= c.quantity THEN w.stock - c.quantity ELSE w.stock END,
         c.seq, coalesce(c.quantity IS NOT NULL AND w.stock >= c.quantity, false), c.quantity
  FROM walk w JOIN calls c ON c.product_id = w.product_id AND c.rn = w.rn + 1
), decided AS (SELECT * FROM walk WHERE seq IS NOT NULL AND qty IS NOT NULL), run AS (
  SELECT *, sum(qty) OVER (PARTITION BY product_id ORDER BY seq) AS upto FROM decided
)
SELECT r.product_id, any_value(p.units_in_stock) AS units_in_stock, count(*) FILTER (NOT accepted) AS refused_calls,
       CAST(sum(qty) FILTER (NOT accepted) AS BIGINT) AS refused_quantity, CAST(max(upto) AS BIGINT) AS stock_needed
FROM run r JOIN products p ON p.product_id = r.product_id
GROUP BY r.product_id HAVING count(*) FILTER (NOT accepted) > 0
