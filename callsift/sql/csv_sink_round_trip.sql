SELECT CASE WHEN language = '' THEN NULL ELSE language END AS language,
       CAST(total_calls AS VARCHAR) AS total_calls, CAST(connected_calls AS VARCHAR) AS connected_calls,
       CAST(connect_rate_pct AS VARCHAR) AS connect_rate_pct
FROM ({{connect_rate_by_language}})
