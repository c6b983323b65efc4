-- The run's log row has a new run time, so ingestion_log grows by one.
SELECT (SELECT count(*) FROM {{clean_calls}} c) AS batch_rows,
       (SELECT count(*) FROM ({{load_calls_table}})) AS calls_rows,
       (SELECT count(*) + 1 FROM ingestion_log) AS log_rows
