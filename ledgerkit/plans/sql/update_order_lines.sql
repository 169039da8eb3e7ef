-- Order lines after all update calls.
WITH st AS (
  SELECT order_id, product_id, count(*) AS holders, first(quantity) AS q0
  FROM order_lines GROUP BY order_id, product_id
), pt AS (
  SELECT a.order_id, a.product_id,
         arg_max(a.quantity, a.seq) FILTER (WHERE a.quantity IS NOT NULL) AS pq,
         arg_max(a.unit_price, a.seq) FILTER (WHERE a.unit_price IS NOT NULL) AS pp,
         arg_max(a.discount, a.seq) FILTER (WHERE a.discount IS NOT NULL) AS pd
  FROM order_actions a JOIN st ON st.order_id = a.order_id AND st.product_id = a.product_id
  WHERE a.action = 'update' AND st.holders = 1 AND st.q0 IS NOT NULL
  GROUP BY a.order_id, a.product_id
), fin AS (
  SELECT l.line_id, l.order_id, l.product_id, coalesce(pt.pq, l.quantity) AS quantity,
         coalesce(pt.pp, l.unit_price) AS unit_price, coalesce(pt.pd, l.discount) AS discount,
         l.quantity AS q_before
  FROM order_lines l LEFT JOIN pt ON pt.order_id = l.order_id AND pt.product_id = l.product_id
)
SELECT line_id, order_id, product_id, quantity, unit_price, discount FROM fin
