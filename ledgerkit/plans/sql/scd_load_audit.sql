-- Status of every staging key before a type 2 load.
WITH r AS (
  SELECT DISTINCT customer_id, extracted_at, name, email, address FROM staging_customer
), m AS (
  SELECT customer_id, max(extracted_at) AS mx FROM staging_customer GROUP BY customer_id
), l AS (
  SELECT r.* FROM r JOIN m ON r.customer_id = m.customer_id AND r.extracted_at = m.mx
), img_all AS (
  SELECT customer_id, max(extracted_at) AS extracted_at, count(*) AS images,
         first(name) AS name, first(email) AS email, first(address) AS address
  FROM l GROUP BY customer_id
), img AS (
  SELECT * FROM img_all WHERE images = 1
), k AS (
  SELECT s.customer_id,
         max(CASE WHEN coalesce(d.is_current, false) THEN 1 ELSE 0 END) AS any_current,
         max(CASE WHEN coalesce(d.is_current, false) AND coalesce(d.name <> s.name OR d.email <> s.email OR d.address <> s.address, false) THEN 1 ELSE 0 END) AS any_changed,
         count(d.customer_id) AS dim_rows
  FROM img s LEFT JOIN dim_customer d ON d.customer_id = s.customer_id
  GROUP BY s.customer_id
)
SELECT a.customer_id,
       CASE WHEN a.images > 1 THEN 'conflict'
            WHEN k.dim_rows = 0 THEN 'new'
            WHEN k.any_current = 0 THEN 'reopened'
            WHEN k.any_changed = 1 THEN 'changed'
            ELSE 'unchanged' END AS status
FROM img_all a LEFT JOIN k ON k.customer_id = a.customer_id
