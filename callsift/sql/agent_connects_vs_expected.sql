-- Connected calls per agent against the sum of the rates of the language and hour of each call.
SELECT *, CASE WHEN expected_calls > 0 THEN connected_calls / expected_calls END AS connect_index
FROM (SELECT agent_id, count(*) AS total_calls, count(*) FILTER (call_outcome = 'connected') AS connected_calls, sum(rate) AS expected_calls
      FROM (SELECT agent_id, call_outcome,
                   count(*) FILTER (call_outcome = 'connected') OVER segment / count(*) OVER segment AS rate
            FROM loaded_calls WINDOW segment AS (PARTITION BY language, call_hour))
      GROUP BY agent_id)
