-- Order lines after the guarded insert: accepted calls as given.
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
), decided AS (SELECT * FROM walk WHERE seq IS NOT NULL), acc AS (
  SELECT a.seq, a.order_id, a.product_id, a.quantity, a.unit_price AS unit_price, a.discount
  FROM order_actions a JOIN decided d ON d.seq = a.seq LEFT JOIN products p ON p.product_id = a.product_id
  WHERE d.accepted
)
SELECT line_id, order_id, product_id, quantity, unit_price, discount FROM order_lines
UNION ALL
SELECT (SELECT max(line_id) FROM order_lines) + row_number() OVER (ORDER BY seq) AS line_id,
       order_id, product_id, quantity, unit_price, discount FROM acc
