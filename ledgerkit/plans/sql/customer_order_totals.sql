-- Per current customer and order month: orders, lines and exact revenue of the order report.
SELECT c.customer_id, c.name AS company_name, CAST(year(h.order_date) AS INTEGER) AS order_year,
       CAST(month(h.order_date) AS INTEGER) AS order_month,
       count(DISTINCT h.order_id) AS orders, count(*) AS lines,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(38,4)) AS revenue
FROM order_headers h
JOIN order_lines l ON l.order_id = h.order_id
JOIN products p ON p.product_id = l.product_id
JOIN dim_customer c ON c.customer_id = h.customer_id AND c.is_current
GROUP BY 1, 2, 3, 4
