SELECT column_name, changed_keys FROM (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE l.agent_id IS DISTINCT FROM b.agent_id) AS agent_id,
           count(*) FILTER (WHERE l.customer_phone IS DISTINCT FROM b.customer_phone) AS customer_phone,
           count(*) FILTER (WHERE l.start_time IS DISTINCT FROM b.start_time) AS start_time,
           count(*) FILTER (WHERE l.end_time IS DISTINCT FROM b.end_time) AS end_time,
           count(*) FILTER (WHERE l.call_outcome IS DISTINCT FROM b.call_outcome) AS call_outcome,
           count(*) FILTER (WHERE l.language IS DISTINCT FROM b.language) AS language,
           count(*) FILTER (WHERE l.disposition_code IS DISTINCT FROM b.disposition_code) AS disposition_code,
           count(*) FILTER (WHERE l.amount_promised IS DISTINCT FROM b.amount_promised) AS amount_promised,
           count(*) FILTER (WHERE l.retry_flag IS DISTINCT FROM b.retry_flag) AS retry_flag,
           count(*) FILTER (WHERE l.call_duration_seconds IS DISTINCT FROM b.call_duration_seconds) AS call_duration_seconds,
           count(*) FILTER (WHERE l.call_hour IS DISTINCT FROM b.call_hour) AS call_hour,
           count(*) FILTER (WHERE l.call_date IS DISTINCT FROM b.call_date) AS call_date,
           count(*) FILTER (WHERE l.is_weekend IS DISTINCT FROM b.is_weekend) AS is_weekend,
           count(*) FILTER (WHERE l.duration_bucket IS DISTINCT FROM b.duration_bucket) AS duration_bucket,
           count(*) FILTER (WHERE l.is_amount_imputed IS DISTINCT FROM b.is_amount_imputed) AS is_amount_imputed
    FROM loaded_calls l JOIN {{clean_calls}} b ON l.call_id = b.call_id
  ) ON COLUMNS(*) INTO NAME column_name VALUE changed_keys
) WHERE changed_keys > 0
