SELECT call_date, call_outcome, count(*) AS calls FROM loaded_calls GROUP BY call_date, call_outcome
