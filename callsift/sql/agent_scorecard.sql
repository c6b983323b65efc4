SELECT agent_id, total_calls,
       CAST((20000 * c + total_calls) // (2 * total_calls) AS DOUBLE) / 100 AS connect_rate_pct,
       CAST((20000 * b + total_calls) // (2 * total_calls) AS DOUBLE) / 100 AS callback_rate_pct,
       CAST((20000 * l + total_calls) // (2 * total_calls) AS DOUBLE) / 100 AS long_call_pct,
       CASE WHEN m > 0 THEN CAST(sign(s) * ((2 * abs(s) + m * 10000) // (2 * m * 10000)) AS DOUBLE) / 100 END
         AS avg_real_amount
FROM (
  SELECT agent_id, count(*) AS total_calls,
         count(*) FILTER (WHERE call_outcome = 'connected') AS c,
         count(*) FILTER (WHERE call_outcome = 'callback_requested') AS b,
         count(*) FILTER (WHERE duration_bucket = 'long') AS l,
         sum(CAST(CAST(amount_promised AS DECIMAL(38, 6)) * 1000000 AS HUGEINT))
           FILTER (WHERE is_amount_imputed = false AND amount_promised IS NOT NULL) AS s,
         count(*) FILTER (WHERE is_amount_imputed = false AND amount_promised IS NOT NULL) AS m
  FROM loaded_calls GROUP BY agent_id
)
