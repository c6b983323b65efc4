SELECT call_date, promises, total_promised,
       CAST(sign(s) * ((2 * abs(s) + promises * 10000) // (2 * promises * 10000)) AS DOUBLE) / 100 AS avg_promised
FROM (
  SELECT call_date, count(*) AS promises, sum(amount_promised) AS total_promised,
         sum(CAST(CAST(amount_promised AS DECIMAL(38, 6)) * 1000000 AS HUGEINT)) AS s
  FROM loaded_calls WHERE is_amount_imputed = false AND amount_promised IS NOT NULL
  GROUP BY call_date
)
