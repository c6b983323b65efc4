SELECT total_rows, distinct_keys, total_rows - distinct_keys AS duplicate_rows
FROM (
  SELECT count(*) AS total_rows,
         CAST(count(DISTINCT call_id) + coalesce(max(CASE WHEN call_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_keys
  FROM call_logs
)
