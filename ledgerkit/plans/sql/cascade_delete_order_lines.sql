-- Lines left after removing those of cancelled orders that have a header.
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_actions a JOIN order_headers h ON h.order_id = a.order_id
                  WHERE a.action = 'cancel_order' AND a.order_id = l.order_id)
