-- Type 2 load dated 2027-01-04: close changed current rows, open a version where none is current.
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
), j AS (
  SELECT d.*, s.customer_id IS NOT NULL AND coalesce(d.is_current, false) AND coalesce(d.name <> s.name OR d.email <> s.email OR d.address <> s.address, false) AS close_it,
         s.customer_id IS NOT NULL AS has_img
  FROM dim_customer d LEFT JOIN img s ON s.customer_id = d.customer_id
)
SELECT customer_id, name, email, address, start_date,
       CASE WHEN close_it THEN DATE '2027-01-04' ELSE end_date END AS end_date,
       CASE WHEN close_it THEN false ELSE is_current END AS is_current
FROM j
UNION ALL
SELECT s.customer_id, s.name, s.email, s.address, DATE '2027-01-04', CAST(NULL AS DATE), true
FROM img s
WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.customer_id = s.customer_id
                  AND coalesce(j.is_current, false) AND NOT j.close_it)
