-- Lookup calls whose order has no lines.
SELECT a.seq, a.order_id, 'not_found' AS status,
       'The OrderID ' || CAST(a.order_id AS VARCHAR) || ' does not exist' AS message, 1 AS return_code
FROM order_actions a
WHERE a.action = 'lookup' AND (a.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = a.order_id))
