-- Each landing file validated and cleaned on its own; the latest file's row wins per call_id.
SELECT * FROM loaded_calls l WHERE NOT EXISTS (SELECT 1 FROM per_file b WHERE b.call_id = l.call_id)
UNION ALL
SELECT * EXCLUDE (first_seq) FROM per_file
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY first_seq DESC) = 1
