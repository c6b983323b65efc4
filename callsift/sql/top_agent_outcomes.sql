SELECT agent_id, call_outcome, count(*) AS calls FROM loaded_calls
WHERE agent_id IN (SELECT agent_id FROM ({{top_agent_totals}}))
GROUP BY agent_id, call_outcome
