SELECT customer_phone, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected_calls,
       count(DISTINCT agent_id) AS distinct_agents, min(start_time) AS first_call, max(start_time) AS last_call
FROM loaded_calls WHERE customer_phone IS NOT NULL
GROUP BY customer_phone HAVING count(*) >= 2
