SELECT call_date, count(*) AS calls FROM {{calls}} c GROUP BY call_date
