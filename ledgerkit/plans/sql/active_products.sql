-- Products not discontinued, with supplier company and category names.
SELECT p.product_id, p.product_name, p.quantity_per_unit, p.unit_price, s.company_name, c.category_name
FROM products p
JOIN suppliers s ON s.supplier_id = p.supplier_id
JOIN categories c ON c.category_id = p.category_id
WHERE p.discontinued = false
