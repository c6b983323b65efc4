SELECT received_date, valid_records, late_records,
       CAST((20000 * late_records + valid_records) // (2 * valid_records) AS DOUBLE) / 100 AS late_pct,
       max_delay_days
FROM (
  SELECT CAST(received_at AS DATE) AS received_date, count(*) AS valid_records,
         count(*) FILTER (WHERE delay >= 2 * 86400) AS late_records,
         CAST(max(CASE WHEN delay >= 0 THEN delay // 86400 ELSE -((-delay) // 86400) END) AS BIGINT) AS max_delay_days
  FROM (
    SELECT received_at,
           CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END AS delay
    FROM (SELECT received_at, epoch_us(received_at) - epoch_us(_s_inst) AS d FROM {{validated_calls}} v WHERE is_valid)
  )
  GROUP BY 1
)
