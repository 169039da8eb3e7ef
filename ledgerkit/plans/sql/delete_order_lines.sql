-- Order lines whose pair no delete call names.
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_actions a WHERE a.action = 'delete_line'
                  AND a.order_id = l.order_id AND a.product_id = l.product_id)
