-- Headers whose customer is null, unknown, or without a current dimension row.
WITH k AS (SELECT customer_id, max(CASE WHEN is_current THEN 1 ELSE 0 END) AS cur FROM dim_customer GROUP BY 1)
SELECT h.order_id, h.customer_id, k.customer_id IS NULL AS unknown_customer
FROM order_headers h LEFT JOIN k ON k.customer_id = h.customer_id
WHERE k.customer_id IS NULL OR k.cur = 0
