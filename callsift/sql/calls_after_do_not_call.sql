-- Calls to customers after their first do-not-call mark.
SELECT c.call_id, c.agent_id, c.customer_phone, c.start_time, d.since AS do_not_call_since
FROM loaded_calls c JOIN (SELECT customer_phone, min(start_time) AS since FROM loaded_calls WHERE disposition_code = 'DNC' GROUP BY customer_phone) d
  ON c.customer_phone = d.customer_phone AND c.start_time > d.since
