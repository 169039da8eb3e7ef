-- (order, product) pairs held by more than one line.
SELECT order_id, product_id, count(*) AS line_count FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1
