-- Callback requests followed up within 72 hours, per agent.
WITH requests AS (
  SELECT r.agent_id, r.start_time,
         r.customer_phone IS NOT NULL AND r.start_time <= (SELECT max(start_time) FROM loaded_calls) - INTERVAL 72 HOUR AS judged,
         (SELECT min(f.start_time) FROM loaded_calls f WHERE f.customer_phone = r.customer_phone
            AND f.start_time > r.start_time AND f.start_time <= r.start_time + INTERVAL 72 HOUR) AS follow_up
  FROM loaded_calls r WHERE r.call_outcome = 'callback_requested'
)
SELECT agent_id, count(*) AS callback_requests, count(*) FILTER (judged) AS judged_requests,
       count(follow_up) FILTER (judged) AS followed_up,
       CASE WHEN count(*) FILTER (judged) > 0
            THEN ((20000 * count(follow_up) FILTER (judged) + count(*) FILTER (judged)) // (2 * count(*) FILTER (judged))) / 100.0 END AS follow_up_pct,
       avg(epoch_us(follow_up) - epoch_us(start_time)) FILTER (judged AND follow_up IS NOT NULL) / 3600000000.0 AS avg_hours_to_follow_up
FROM requests GROUP BY agent_id
