-- Keys without exactly one current row, or with overlapping versions.
WITH r AS (SELECT DISTINCT * FROM dim_customer),
cur AS (SELECT customer_id, CAST(sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS BIGINT) AS current_rows FROM r GROUP BY customer_id),
v AS (SELECT row_number() OVER () AS vid, customer_id, start_date, coalesce(end_date, DATE '9999-12-31') AS e FROM r WHERE start_date < coalesce(end_date, DATE '9999-12-31')),
ov AS (
  SELECT DISTINCT a.customer_id FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.vid < b.vid
  WHERE a.start_date < b.e AND b.start_date < a.e
)
SELECT cur.customer_id, cur.current_rows, ov.customer_id IS NOT NULL AS overlapping
FROM cur LEFT JOIN ov ON ov.customer_id = cur.customer_id
WHERE cur.current_rows <> 1 OR ov.customer_id IS NOT NULL
