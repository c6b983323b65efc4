-- Stored calls that break a rule, with their problems in order.
SELECT * FROM (SELECT call_id, list_filter([
  CASE WHEN call_id IS NULL OR call_id = '' THEN 'missing field: call_id' END,
  CASE WHEN agent_id IS NULL OR agent_id = '' THEN 'missing field: agent_id' END,
  CASE WHEN customer_phone IS NULL OR customer_phone = '' THEN 'missing field: customer_phone' END,
  CASE WHEN start_time IS NULL THEN 'missing field: start_time' END,
  CASE WHEN end_time IS NULL THEN 'missing field: end_time' END,
  CASE WHEN call_outcome IS NULL OR call_outcome = '' THEN 'missing field: call_outcome' END,
  CASE WHEN language IS NULL OR language = '' THEN 'missing field: language' END,
  CASE WHEN disposition_code IS NULL OR disposition_code = '' THEN 'missing field: disposition_code' END,
  CASE WHEN amount_promised IS NULL THEN 'missing field: amount_promised' END,
  CASE WHEN retry_flag IS NULL THEN 'missing field: retry_flag' END,
  CASE WHEN call_duration_seconds IS NULL THEN 'missing field: call_duration_seconds' END,
  CASE WHEN call_hour IS NULL THEN 'missing field: call_hour' END,
  CASE WHEN call_date IS NULL THEN 'missing field: call_date' END,
  CASE WHEN is_weekend IS NULL THEN 'missing field: is_weekend' END,
  CASE WHEN duration_bucket IS NULL OR duration_bucket = '' THEN 'missing field: duration_bucket' END,
  CASE WHEN is_amount_imputed IS NULL THEN 'missing field: is_amount_imputed' END,
  CASE WHEN call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested') THEN 'invalid call_outcome: ' || call_outcome END,
  CASE WHEN language NOT IN ('Hindi', 'English', 'Marathi') THEN 'invalid language: ' || language END,
  CASE WHEN disposition_code NOT IN ('PTP', 'RTP', 'WN', 'NI', 'DNC', 'BUSY', 'SWITCHED_OFF') THEN 'invalid disposition_code: ' || disposition_code END,
  CASE WHEN end_time <= start_time THEN 'end_time is not after start_time' END,
  CASE WHEN call_duration_seconds <> sign(us) * (abs(us) // 1000000) THEN 'wrong call_duration_seconds' END,
  CASE WHEN call_hour <> hour(start_time) THEN 'wrong call_hour' END,
  CASE WHEN call_date <> CAST(start_time AS DATE) THEN 'wrong call_date' END,
  CASE WHEN is_weekend <> (isodow(start_time) >= 6) THEN 'wrong is_weekend' END,
  CASE WHEN duration_bucket <> CASE WHEN us < 60000000 THEN 'short' WHEN us <= 300000000 THEN 'medium' WHEN us IS NOT NULL THEN 'long' END THEN 'wrong duration_bucket' END,
  CASE WHEN is_amount_imputed AND amount_promised <> 0 THEN 'imputed amount is not 0' END
], lambda p: p IS NOT NULL) AS problems
FROM (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS us FROM loaded_calls)) WHERE len(problems) > 0
