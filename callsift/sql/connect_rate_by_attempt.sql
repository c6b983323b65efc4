-- Connect rate of the n-th call to a customer, up to the first connected one.
WITH numbered AS (
  SELECT row_number() OVER w AS attempt_number, coalesce(call_outcome = 'connected', false) AS connected,
         coalesce(sum(CASE WHEN call_outcome = 'connected' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM loaded_calls WHERE customer_phone IS NOT NULL AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id)
)
SELECT attempt_number, count(*) AS customers_called, count(*) FILTER (connected) AS customers_connected,
       ((20000 * count(*) FILTER (connected) + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct
FROM numbered WHERE before = 0 GROUP BY attempt_number
