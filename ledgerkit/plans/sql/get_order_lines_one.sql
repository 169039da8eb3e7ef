-- The lines of order 100000007.
SELECT line_id, order_id, product_id, quantity, unit_price, discount FROM order_lines WHERE order_id = 100000007
