SELECT agent_id, count(*) AS total_calls FROM loaded_calls WHERE agent_id IS NOT NULL
GROUP BY agent_id ORDER BY total_calls DESC, agent_id LIMIT 3
