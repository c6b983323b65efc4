SELECT * FROM {{clean_calls}} c
