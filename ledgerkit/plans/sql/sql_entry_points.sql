-- Both date formats of every order date.
SELECT order_id, strftime(order_date, '%m/%d/%Y') AS mmddyyyy, strftime(order_date, '%Y%m%d') AS yyyymmdd
FROM order_headers
