-- Placement decided from a stream ends as the batch placement.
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
), decided AS (SELECT * FROM walk WHERE seq IS NOT NULL)
SELECT a.seq, a.order_id, a.product_id,
  CASE WHEN p.units_in_stock IS NULL THEN 'invalid_product'
       WHEN a.quantity IS NULL THEN 'invalid_quantity'
       WHEN d.accepted THEN 'placed' ELSE 'insufficient_stock' END AS status,
  CASE WHEN p.units_in_stock IS NULL THEN 'Invalid ProductID.'
       WHEN a.quantity IS NULL THEN NULL
       WHEN d.accepted THEN 'Order placed successfully.'
       ELSE 'Not enough stock available. Operation aborted.' END AS message,
  0 AS return_code,
  CAST(d.stock AS INTEGER) AS stock_after,
  coalesce(d.accepted AND d.stock < p.reorder_level, false) AS below_reorder
FROM order_actions a
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN decided d ON d.seq = a.seq
WHERE a.action = 'place'
