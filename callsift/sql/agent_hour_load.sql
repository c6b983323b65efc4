-- Connect rate by the number of calls an agent made in an hour.
SELECT calls AS calls_in_hour, count(*) AS agent_hours, CAST(sum(calls) AS BIGINT) AS total_calls, CAST(sum(connected) AS BIGINT) AS connected_calls,
       ((20000 * sum(connected) + sum(calls)) // (2 * sum(calls))) / 100.0 AS connect_rate_pct
FROM (SELECT count(*) AS calls, count(*) FILTER (call_outcome = 'connected') AS connected FROM loaded_calls
      WHERE agent_id IS NOT NULL AND call_date IS NOT NULL AND call_hour IS NOT NULL GROUP BY agent_id, call_date, call_hour)
GROUP BY calls
