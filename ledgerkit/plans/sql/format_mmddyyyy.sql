-- Each order date as MM/DD/YYYY text.
SELECT order_id, strftime(order_date, '%m/%d/%Y') AS order_date_mmddyyyy FROM order_headers
