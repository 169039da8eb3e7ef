-- Type 1 upsert per extract day: each key ends with its image from its latest non-conflicting day.
WITH r AS (
  SELECT DISTINCT customer_id, CAST(extracted_at AS DATE) AS d, extracted_at, name, email, address FROM staging_customer
), m AS (
  SELECT customer_id, d, max(extracted_at) AS mx FROM r GROUP BY 1, 2
), l AS (
  SELECT r.* FROM r JOIN m ON r.customer_id = m.customer_id AND r.d = m.d AND r.extracted_at = m.mx
), di AS (
  SELECT customer_id, d, count(*) AS images, first(name) AS name, first(email) AS email, first(address) AS address
  FROM l GROUP BY 1, 2
), img AS (
  SELECT customer_id, arg_max_null(name, d) AS name, arg_max_null(email, d) AS email, arg_max_null(address, d) AS address
  FROM (SELECT * FROM di WHERE images = 1) GROUP BY customer_id
)
SELECT d.customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE d.name END AS name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE d.email END AS email,
       CASE WHEN s.customer_id IS NOT NULL THEN s.address ELSE d.address END AS address
FROM dim_customer d LEFT JOIN img s ON s.customer_id = d.customer_id
UNION ALL
SELECT s.customer_id, s.name, s.email, s.address FROM img s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = s.customer_id)
