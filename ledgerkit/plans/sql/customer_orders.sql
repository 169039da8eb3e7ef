-- Every order line with its current customer's name, product name and exact line total.
SELECT c.name AS company_name, h.order_id, h.order_date, p.product_id, p.product_name,
       l.quantity, l.unit_price,
       CAST(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price AS DECIMAL(30,4)) AS total_price
FROM order_headers h
JOIN order_lines l ON l.order_id = h.order_id
JOIN products p ON p.product_id = l.product_id
JOIN dim_customer c ON c.customer_id = h.customer_id AND c.is_current
