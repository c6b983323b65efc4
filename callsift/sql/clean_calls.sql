-- The clean stage over the valid records: latest start per call_id, local times and derived columns.
SELECT {{carry}} call_id, agent_id, customer_phone,
       _ls AS start_time, _le AS end_time,
       call_outcome, language, disposition_code,
       CASE WHEN _a_missing THEN 0.0
            WHEN _a_type = 'BOOLEAN' THEN CASE WHEN json_extract_string(amount_promised, '$') = 'true' THEN 1.0 ELSE 0.0 END
            ELSE CAST(json_extract_string(amount_promised, '$') AS DOUBLE) END AS amount_promised,
       CASE WHEN _r_type = 'BOOLEAN' THEN json_extract_string(retry_flag, '$') = 'true' END AS retry_flag,
       CAST(sign(_mic) * (abs(_mic) // 1000000) AS BIGINT) AS call_duration_seconds,
       CAST(hour(_ls) AS INTEGER) AS call_hour,
       CAST(_ls AS DATE) AS call_date,
       isodow(_ls) >= 6 AS is_weekend,
       CASE WHEN _mic < 60000000 THEN 'short' WHEN _mic <= 300000000 THEN 'medium' ELSE 'long' END AS duration_bucket,
       _a_missing AS is_amount_imputed
FROM (
  SELECT d.*, d._s_wall + INTERVAL 330 MINUTE AS _ls, d._e_wall + INTERVAL 330 MINUTE AS _le,
         epoch_us(d._e_wall) - epoch_us(d._s_wall) AS _mic
  FROM (
    SELECT * FROM {{validated_calls}} v
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY {{scope}} call_id ORDER BY _s_wall DESC, _seq) = 1
  ) d
)
