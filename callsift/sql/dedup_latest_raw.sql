SELECT call_id, _seq, source_file, received_at, agent_id, customer_phone, start_time, end_time,
       call_outcome, language, disposition_code, amount_promised, retry_flag
FROM {{validated_calls}} v
WHERE call_id IS NOT NULL AND _s_wall IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY _s_wall DESC, _seq) = 1
