SELECT call_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, min(first_seq) AS first_seq,
       min(accepted_seq) AS accepted_seq
FROM (
  SELECT call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code,
         amount_promised, retry_flag, count(*) AS n, min(_seq) AS first_seq,
         min(_seq) FILTER (WHERE is_valid) AS accepted_seq
  FROM {{validated_calls}} v WHERE call_id IS NOT NULL
  GROUP BY ALL
)
GROUP BY call_id
HAVING sum(n) >= 2
