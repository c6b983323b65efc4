SELECT run_timestamp, input_file, records_processed, valid_count, rejected_count FROM ingestion_log
WHERE run_timestamp NOT IN (SELECT run_timestamp FROM run_logs)
UNION ALL
SELECT run_timestamp, input_file, total_records, valid_count, invalid_count FROM run_logs
QUALIFY row_number() OVER (PARTITION BY run_timestamp ORDER BY _seq DESC) = 1
