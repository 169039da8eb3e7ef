-- All lines of each looked-up order under the lookup call's seq.
SELECT a.seq, l.line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount
FROM order_actions a JOIN order_lines l ON l.order_id = a.order_id
WHERE a.action = 'lookup'
