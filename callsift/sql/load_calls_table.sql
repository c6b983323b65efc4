SELECT * FROM loaded_calls l WHERE NOT EXISTS (SELECT 1 FROM {{clean_calls}} b WHERE b.call_id = l.call_id)
UNION ALL
SELECT * FROM {{clean_calls}} c
