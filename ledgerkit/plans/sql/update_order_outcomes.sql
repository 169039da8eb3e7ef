-- Status of every update call from the pair it names.
WITH st AS (
  SELECT order_id, product_id, count(*) AS holders, first(quantity) AS q0
  FROM order_lines GROUP BY order_id, product_id
)
SELECT a.seq, a.order_id, a.product_id,
  CASE WHEN st.holders >= 2 THEN 'duplicate_line'
       WHEN st.holders IS NULL OR st.q0 IS NULL THEN 'not_found' ELSE 'updated' END AS status,
  CASE WHEN st.holders >= 2 THEN NULL
       WHEN st.holders IS NULL OR st.q0 IS NULL THEN 'Order detail not found.'
       ELSE 'Order details updated successfully.' END AS message,
  0 AS return_code
FROM order_actions a LEFT JOIN st ON st.order_id = a.order_id AND st.product_id = a.product_id
WHERE a.action = 'update'
