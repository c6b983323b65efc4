SELECT call_hour, total_calls, callback_calls,
       CAST((20000 * callback_calls + total_calls) // (2 * total_calls) AS DOUBLE) / 100 AS callback_rate_pct
FROM (SELECT call_hour, count(*) AS total_calls,
             count(*) FILTER (WHERE call_outcome = 'callback_requested') AS callback_calls
      FROM loaded_calls GROUP BY call_hour)
