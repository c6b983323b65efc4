SELECT count(*) FILTER (WHERE lk IS NULL) AS inserted,
       count(*) FILTER (WHERE lk IS NOT NULL AND bk IS NOT NULL AND NOT same) AS changed,
       count(*) FILTER (WHERE lk IS NOT NULL AND bk IS NOT NULL AND same) AS unchanged,
       count(*) FILTER (WHERE bk IS NULL) AS kept
FROM (
  SELECT l.call_id AS lk, b.call_id AS bk,
         (l.agent_id IS NOT DISTINCT FROM b.agent_id AND l.customer_phone IS NOT DISTINCT FROM b.customer_phone
          AND l.start_time IS NOT DISTINCT FROM b.start_time AND l.end_time IS NOT DISTINCT FROM b.end_time
          AND l.call_outcome IS NOT DISTINCT FROM b.call_outcome AND l.language IS NOT DISTINCT FROM b.language
          AND l.disposition_code IS NOT DISTINCT FROM b.disposition_code
          AND l.amount_promised IS NOT DISTINCT FROM b.amount_promised
          AND l.retry_flag IS NOT DISTINCT FROM b.retry_flag
          AND l.call_duration_seconds IS NOT DISTINCT FROM b.call_duration_seconds
          AND l.call_hour IS NOT DISTINCT FROM b.call_hour AND l.call_date IS NOT DISTINCT FROM b.call_date
          AND l.is_weekend IS NOT DISTINCT FROM b.is_weekend AND l.duration_bucket IS NOT DISTINCT FROM b.duration_bucket
          AND l.is_amount_imputed IS NOT DISTINCT FROM b.is_amount_imputed) AS same
  FROM loaded_calls l FULL OUTER JOIN {{clean_calls}} b ON l.call_id = b.call_id
)
