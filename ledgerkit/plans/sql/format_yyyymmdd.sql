-- Each order date as YYYYMMDD text.
SELECT order_id, strftime(order_date, '%Y%m%d') AS order_date_yyyymmdd FROM order_headers
