-- Malformed calls of the log with the reason they are quarantined.
SELECT seq, action,
  CASE WHEN action IS NULL OR action NOT IN ('place', 'update', 'delete_line', 'cancel_order', 'lookup') THEN 'unknown_action'
       ELSE 'missing_field' END AS reason
FROM order_actions
WHERE action IS NULL OR action NOT IN ('place', 'update', 'delete_line', 'cancel_order', 'lookup')
   OR order_id IS NULL
   OR (action IN ('place', 'update', 'delete_line') AND product_id IS NULL)
   OR (action = 'place' AND quantity IS NULL)
