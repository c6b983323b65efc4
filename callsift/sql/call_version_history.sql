-- Versions of each call: its stored row, then each file's row that differs from the one before. Continues a list of relations.
loads AS (SELECT call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag, call_duration_seconds, call_hour, call_date, is_weekend, duration_bucket, is_amount_imputed, -1 AS first_seq, NULL AS received FROM loaded_calls
          UNION ALL SELECT call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag, call_duration_seconds, call_hour, call_date, is_weekend, duration_bucket, is_amount_imputed, first_seq, received FROM per_file),
changed AS (SELECT *, row(call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag, call_duration_seconds, call_hour, call_date, is_weekend, duration_bucket, is_amount_imputed)
                     IS DISTINCT FROM lag(row(call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag, call_duration_seconds, call_hour, call_date, is_weekend, duration_bucket, is_amount_imputed)) OVER (PARTITION BY call_id ORDER BY first_seq) AS starts FROM loads)
SELECT * EXCLUDE (first_seq, received, starts), row_number() OVER versions AS version_no, received AS valid_from, lead(received) OVER versions AS valid_to
FROM changed WHERE starts WINDOW versions AS (PARTITION BY call_id ORDER BY first_seq)
