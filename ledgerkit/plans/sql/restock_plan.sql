-- Products below their reorder level after placement, with the quantity to order and the supplier.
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
), decided AS (SELECT * FROM walk WHERE seq IS NOT NULL), used AS (SELECT product_id, sum(qty) AS q FROM decided WHERE accepted GROUP BY product_id),
fin AS (SELECT p.product_id, p.product_name, p.supplier_id, CAST(p.units_in_stock - coalesce(u.q, 0) AS INTEGER) AS units_in_stock, p.reorder_level
        FROM products p LEFT JOIN used u ON u.product_id = p.product_id)
SELECT f.product_id, f.product_name, f.supplier_id, s.company_name, f.units_in_stock, f.reorder_level,
       f.reorder_level - f.units_in_stock AS reorder_quantity
FROM fin f LEFT JOIN suppliers s ON s.supplier_id = f.supplier_id
WHERE f.units_in_stock < f.reorder_level
