-- Delete calls in seq order: the first call for a present pair deletes its rows.
WITH f AS (
  SELECT order_id, product_id, min(seq) AS first_seq FROM order_actions
  WHERE action = 'delete_line' AND order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
), h AS (SELECT order_id, product_id, count(*) AS n FROM order_lines GROUP BY 1, 2),
c AS (
  SELECT a.seq, a.order_id, a.product_id, coalesce(a.seq = f.first_seq AND h.n IS NOT NULL, false) AS del, h.n
  FROM order_actions a
  LEFT JOIN f ON f.order_id = a.order_id AND f.product_id = a.product_id
  LEFT JOIN h ON h.order_id = a.order_id AND h.product_id = a.product_id
  WHERE a.action = 'delete_line'
)
SELECT seq, order_id, product_id,
  CASE WHEN del THEN 'deleted' ELSE 'not_found' END AS status,
  CASE WHEN del THEN 'Order detail deleted successfully.' ELSE 'Invalid OrderID or ProductID. No matching record found.' END AS message,
  CASE WHEN del THEN 0 ELSE -1 END AS return_code,
  CAST(CASE WHEN del THEN n ELSE 0 END AS BIGINT) AS lines_deleted
FROM c
