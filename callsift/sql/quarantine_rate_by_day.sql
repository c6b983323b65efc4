SELECT received_date, received, quarantined,
       CAST((20000 * quarantined + received) // (2 * received) AS DOUBLE) / 100 AS quarantine_pct
FROM (SELECT CAST(received_at AS DATE) AS received_date, count(*) AS received,
             count(*) FILTER (WHERE NOT is_valid) AS quarantined
      FROM {{validated_calls}} v GROUP BY 1)
