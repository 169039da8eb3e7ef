-- Pairs of products that two or more orders hold, against what chance would give.
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
count_of AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) > 1
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN count_of a ON a.product_id = product_a JOIN count_of b ON b.product_id = product_b
