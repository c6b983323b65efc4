SELECT CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DOUBLE) / 100 END AS long_call_pct,
       CASE WHEN m > 0 THEN CAST(sign(s) * ((2 * abs(s) + m * 10000) // (2 * m * 10000)) AS DOUBLE) / 100 END
         AS avg_amount_promised_long
FROM (
  SELECT count(*) AS n, count(*) FILTER (WHERE duration_bucket = 'long') AS k,
         sum(CAST(CAST(amount_promised AS DECIMAL(38, 6)) * 1000000 AS HUGEINT))
           FILTER (WHERE duration_bucket = 'long' AND amount_promised IS NOT NULL {{amount_filter}}) AS s,
         count(*) FILTER (WHERE duration_bucket = 'long' AND amount_promised IS NOT NULL {{amount_filter}}) AS m
  FROM loaded_calls
)
