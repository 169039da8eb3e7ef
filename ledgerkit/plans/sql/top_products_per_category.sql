-- The five best-selling products by quantity per category, ties kept.
WITH t AS (
  SELECT p.category_id, l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity
  FROM order_lines l JOIN products p ON p.product_id = l.product_id
  WHERE l.quantity IS NOT NULL
  GROUP BY p.category_id, l.product_id
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY category_id ORDER BY total_quantity DESC) AS INTEGER) AS rank FROM t
)
SELECT category_id, product_id, total_quantity, rank FROM r WHERE rank <= 5
