SELECT field, value, count(*) AS rows FROM (
  SELECT 'call_outcome' AS field, call_outcome AS value FROM call_logs
  WHERE call_outcome IS NOT NULL AND call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested')
  UNION ALL
  SELECT 'language', language FROM call_logs
  WHERE language IS NOT NULL AND language NOT IN ('Hindi', 'English', 'Marathi')
  UNION ALL
  SELECT 'disposition_code', disposition_code FROM call_logs
  WHERE disposition_code IS NOT NULL AND disposition_code NOT IN ('PTP', 'RTP', 'WN', 'NI', 'DNC', 'BUSY', 'SWITCHED_OFF')
) GROUP BY field, value
