-- Opening stock, placed quantity and closing stock per product and day with placed calls.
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
), decided AS (SELECT * FROM walk WHERE seq IS NOT NULL), days AS (
  SELECT d.product_id, CAST(a.requested_at AS DATE) AS stock_day, sum(d.qty) AS q
  FROM decided d JOIN order_actions a ON a.seq = d.seq WHERE d.accepted GROUP BY ALL
), run AS (SELECT *, sum(q) OVER (PARTITION BY product_id ORDER BY stock_day) AS upto FROM days)
SELECT r.product_id, r.stock_day, CAST(p.units_in_stock - upto + q AS BIGINT) AS opening_stock,
       CAST(q AS BIGINT) AS placed_quantity, CAST(p.units_in_stock - upto AS BIGINT) AS closing_stock
FROM run r JOIN products p ON p.product_id = r.product_id
