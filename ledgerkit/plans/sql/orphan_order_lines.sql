-- Lines whose order has no header or whose product is unknown.
SELECT l.line_id, l.order_id, l.product_id,
       NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id) AS missing_header,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS missing_product
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
