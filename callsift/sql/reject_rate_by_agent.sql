SELECT agent_id, records, rejected, CAST((20000 * rejected + records) // (2 * records) AS DOUBLE) / 100 AS reject_pct
FROM (SELECT agent_id, count(*) AS records, count(*) FILTER (WHERE NOT is_valid) AS rejected
      FROM {{validated_calls}} v GROUP BY agent_id)
