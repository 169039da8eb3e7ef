-- Matched lines and exact revenue per order year, order month and product category.
SELECT CAST(year(h.order_date) AS INTEGER) AS order_year, CAST(month(h.order_date) AS INTEGER) AS order_month,
       p.category_id, COUNT(*) AS lines,
       CAST(SUM(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(38,4)) AS revenue
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2, 3
