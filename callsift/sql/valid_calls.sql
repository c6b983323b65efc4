SELECT _seq, source_file, received_at, call_id, agent_id, customer_phone, start_time, end_time,
       call_outcome, language, disposition_code, amount_promised, retry_flag
FROM {{validated_calls}} v WHERE is_valid
