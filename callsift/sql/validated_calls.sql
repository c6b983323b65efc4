-- Every raw call record with its ordered validation messages and verdict.
-- Helper columns: _s_wall/_e_wall (written wall time, offset dropped),
-- _s_inst/_e_inst (UTC instant), _a_type/_r_type (JSON type of amount and flag).
SELECT q.* EXCLUDE (_errs, _first_ok),
       len(q.validation_errors) = 0 AS is_valid
FROM (
  SELECT r.*,
         list_concat(r._errs,
           CASE WHEN r._seq > r._first_ok THEN ['duplicate call_id: ' || r.call_id] ELSE [] END
         ) AS validation_errors
  FROM (
    SELECT e.*,
           min(CASE WHEN len(e._errs) = 0 AND e.call_id IS NOT NULL THEN e._seq END)
             OVER (PARTITION BY {{scope}} e.call_id) AS _first_ok
    FROM (
      SELECT t.*,
        list_filter([
          CASE WHEN call_id IS NULL OR call_id = '' THEN 'missing field: call_id' END,
          CASE WHEN agent_id IS NULL OR agent_id = '' THEN 'missing field: agent_id' END,
          CASE WHEN customer_phone IS NULL OR customer_phone = '' THEN 'missing field: customer_phone' END,
          CASE WHEN start_time IS NULL OR start_time = '' THEN 'missing field: start_time' END,
          CASE WHEN end_time IS NULL OR end_time = '' THEN 'missing field: end_time' END,
          CASE WHEN call_outcome IS NULL OR call_outcome = '' THEN 'missing field: call_outcome' END,
          CASE WHEN language IS NULL OR language = '' THEN 'missing field: language' END,
          CASE WHEN disposition_code IS NULL OR disposition_code = '' THEN 'missing field: disposition_code' END,
          CASE WHEN _r_missing OR _r_empty THEN 'missing field: retry_flag' END,
          CASE WHEN NOT _r_missing AND NOT _r_bool THEN 'retry_flag is not a boolean' END,
          CASE WHEN NOT _a_missing AND NOT _a_num THEN 'amount_promised is not a number' END,
          CASE WHEN call_outcome IS NOT NULL
                    AND call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested')
               THEN 'invalid call_outcome: ' || call_outcome END,
          CASE WHEN language IS NOT NULL AND language NOT IN ('Hindi', 'English', 'Marathi')
               THEN 'invalid language: ' || language END,
          CASE WHEN disposition_code IS NOT NULL
                    AND disposition_code NOT IN ('PTP', 'RTP', 'WN', 'NI', 'DNC', 'BUSY', 'SWITCHED_OFF')
               THEN 'invalid disposition_code: ' || disposition_code END,
          CASE WHEN start_time IS NOT NULL AND _s_inst IS NULL THEN 'malformed start_time: ' || start_time END,
          CASE WHEN end_time IS NOT NULL AND _e_inst IS NULL THEN 'malformed end_time: ' || end_time END,
          CASE WHEN _e_inst <= _s_inst THEN 'end_time is not after start_time' END
        ], lambda x: x IS NOT NULL) AS _errs
      FROM (
        SELECT w.*,
          w._s_wall - to_seconds(w._s_off) AS _s_inst,
          w._e_wall - to_seconds(w._e_off) AS _e_inst
        FROM (
          SELECT z.*,
            CASE WHEN z._s_m AND z._s_off IS NOT NULL AND substr(z._s_base, 1, 4) <> '0000'
                 THEN try_cast(z._s_base AS TIMESTAMP) END AS _s_wall,
            CASE WHEN z._e_m AND z._e_off IS NOT NULL AND substr(z._e_base, 1, 4) <> '0000'
                 THEN try_cast(z._e_base AS TIMESTAMP) END AS _e_wall
          FROM (
            SELECT y.*,
              CASE WHEN NOT y._s_m THEN NULL
                   WHEN y._s_zone IN ('', 'Z') THEN 0
                   WHEN CAST(substr(y._s_zone, 2, 2) AS INT) < 24 AND CAST(substr(y._s_zone, 5, 2) AS INT) < 60
                   THEN (CASE WHEN substr(y._s_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(y._s_zone, 2, 2) AS INT) * 3600 + CAST(substr(y._s_zone, 5, 2) AS INT) * 60)
              END AS _s_off,
              CASE WHEN NOT y._e_m THEN NULL
                   WHEN y._e_zone IN ('', 'Z') THEN 0
                   WHEN CAST(substr(y._e_zone, 2, 2) AS INT) < 24 AND CAST(substr(y._e_zone, 5, 2) AS INT) < 60
                   THEN (CASE WHEN substr(y._e_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(y._e_zone, 2, 2) AS INT) * 3600 + CAST(substr(y._e_zone, 5, 2) AS INT) * 60)
              END AS _e_off
            FROM (
              SELECT x.*,
                coalesce(regexp_matches(x.start_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$') AND NOT regexp_matches(x.start_time, '^.{10}[Z+-]'), false) AS _s_m,
                coalesce(regexp_matches(x.end_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$') AND NOT regexp_matches(x.end_time, '^.{10}[Z+-]'), false) AS _e_m,
                regexp_replace(regexp_extract(x.start_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$', 1),
                               '^(\d{4}-\d{2}-\d{2}[T ]\d{2})$', '\1:00') AS _s_base,
                regexp_replace(regexp_extract(x.end_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$', 1),
                               '^(\d{4}-\d{2}-\d{2}[T ]\d{2})$', '\1:00') AS _e_base,
                regexp_extract(x.start_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$', 2) AS _s_zone,
                regexp_extract(x.end_time, '^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?)?)(Z|[+-]\d{2}:\d{2})?$', 2) AS _e_zone,
                x.retry_flag IS NULL OR coalesce(x._r_type = 'NULL', false) AS _r_missing,
                coalesce(x._r_type = 'VARCHAR' AND json_extract_string(x.retry_flag, '$') = '', false) AS _r_empty,
                coalesce(x._r_type = 'BOOLEAN', false) AS _r_bool,
                x.amount_promised IS NULL OR coalesce(x._a_type = 'NULL', false) AS _a_missing,
                coalesce(x._a_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN'), false) AS _a_num
              FROM (
                SELECT c.*,
                  CASE WHEN json_valid(c.retry_flag) THEN json_type(c.retry_flag) END AS _r_type,
                  CASE WHEN json_valid(c.amount_promised) THEN json_type(c.amount_promised) END AS _a_type
                FROM {{source}} c
              ) x
            ) y
          ) z
        ) w
      ) t
    ) e
  ) r
) q
