SELECT trim(split_part(m, ':', 1)) AS category, count(*) AS messages
FROM (SELECT unnest(validation_errors) AS m FROM {{validated_calls}} v WHERE NOT is_valid)
GROUP BY 1
