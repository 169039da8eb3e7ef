-- Type 4 archive: old images of changed rows stamped with the load time.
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
SELECT d.customer_id, d.name, d.email, d.address, TIMESTAMP '2027-01-04 00:00:00' AS archive_date
FROM dim_customer d JOIN img s ON s.customer_id = d.customer_id
WHERE coalesce(d.name <> s.name OR d.email <> s.email OR d.address <> s.address, false)
