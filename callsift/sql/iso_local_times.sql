SELECT call_id,
       CASE WHEN start_time IS NOT NULL THEN strftime(start_time, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN strftime(start_time, '%f') <> '000000' THEN '.' || strftime(start_time, '%f') ELSE '' END
            || '+05:30' END AS start_text,
       CASE WHEN end_time IS NOT NULL THEN strftime(end_time, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN strftime(end_time, '%f') <> '000000' THEN '.' || strftime(end_time, '%f') ELSE '' END
            || '+05:30' END AS end_text
FROM loaded_calls
