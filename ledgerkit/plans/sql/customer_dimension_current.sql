-- Distinct dimension rows flagged current.
SELECT DISTINCT * FROM dim_customer WHERE is_current
