-- Calls whose client time lags more than an hour behind an earlier call's time.
WITH r AS (
  SELECT seq, requested_at,
         max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_before
  FROM order_actions
)
SELECT seq, requested_at, high_before,
       CAST(floor((epoch_us(high_before) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE epoch_us(high_before) - epoch_us(requested_at) > 3600000000
