-- Type 0 load: new keys inserted, known keys untouched.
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
)
SELECT customer_id, name, email, address FROM dim_customer
UNION ALL
SELECT s.customer_id, s.name, s.email, s.address FROM img s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id)
