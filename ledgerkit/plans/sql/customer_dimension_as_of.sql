-- Distinct dimension versions valid on 2025-06-30.
SELECT DISTINCT * FROM dim_customer
WHERE start_date <= DATE '2025-06-30' AND (end_date IS NULL OR DATE '2025-06-30' < end_date)
