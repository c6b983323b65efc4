SELECT language, total_calls, connected_calls,
       CAST((20000 * connected_calls + total_calls) // (2 * total_calls) AS DOUBLE) / 100 AS connect_rate_pct
FROM (SELECT language, count(*) AS total_calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected_calls
      FROM {{calls}} c GROUP BY language)
