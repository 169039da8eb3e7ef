-- Headers that no cancel call names.
SELECT h.* FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_actions a WHERE a.action = 'cancel_order' AND a.order_id = h.order_id)
