-- Stored calls with today's derived columns and imputation flags.
SELECT * REPLACE (
  coalesce(amount_promised, 0.0) AS amount_promised,
  CASE WHEN amount_promised IS NULL THEN true ELSE coalesce(is_amount_imputed, false) END AS is_amount_imputed,
  coalesce(call_duration_seconds, CAST(sign(epoch_us(end_time) - epoch_us(start_time)) * (abs(epoch_us(end_time) - epoch_us(start_time)) // 1000000) AS BIGINT)) AS call_duration_seconds,
  coalesce(duration_bucket, CASE WHEN epoch_us(end_time) - epoch_us(start_time) < 60000000 THEN 'short'
    WHEN epoch_us(end_time) - epoch_us(start_time) <= 300000000 THEN 'medium' WHEN end_time IS NOT NULL AND start_time IS NOT NULL THEN 'long' END) AS duration_bucket,
  coalesce(call_hour, CAST(hour(start_time) AS INTEGER)) AS call_hour,
  coalesce(call_date, CAST(start_time AS DATE)) AS call_date,
  coalesce(is_weekend, isodow(start_time) >= 6) AS is_weekend)
FROM loaded_calls
