SELECT 'valid' AS category, count(*) FILTER (WHERE is_valid) AS count FROM {{validated_calls}} v
UNION ALL
SELECT 'rejected', count(*) FILTER (WHERE NOT is_valid) FROM {{validated_calls}} v
UNION ALL
SELECT trim(split_part(m, ':', 1)), count(*)
FROM (SELECT unnest(validation_errors) AS m FROM {{validated_calls}} v WHERE NOT is_valid)
GROUP BY 1
