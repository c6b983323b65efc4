SELECT rows_in, rows_out, rows_in - rows_out AS duplicates_removed, amounts_imputed, short_calls, medium_calls, long_calls
FROM (SELECT count(*) AS rows_in FROM {{validated_calls}} v WHERE is_valid)
CROSS JOIN (
  SELECT count(*) AS rows_out, count(*) FILTER (WHERE is_amount_imputed) AS amounts_imputed,
         count(*) FILTER (WHERE duration_bucket = 'short') AS short_calls,
         count(*) FILTER (WHERE duration_bucket = 'medium') AS medium_calls,
         count(*) FILTER (WHERE duration_bucket = 'long') AS long_calls
  FROM {{clean_calls}} c
)
