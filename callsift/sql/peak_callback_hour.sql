SELECT call_hour, callback_rate_pct FROM ({{callback_rate_by_hour}})
ORDER BY callback_rate_pct DESC, call_hour NULLS FIRST LIMIT 1
