SELECT 'connect_rate_by_language.csv' AS report_file, (SELECT count(DISTINCT coalesce(language, chr(1))) FROM loaded_calls) AS data_rows
UNION ALL SELECT 'callback_rate_by_hour.csv', (SELECT count(*) FROM (SELECT call_hour FROM loaded_calls GROUP BY call_hour))
UNION ALL SELECT 'long_calls_stats.csv', 1
UNION ALL SELECT 'top3_agents_outcomes.csv', (SELECT count(*) FROM ({{top_agent_outcomes}}))
UNION ALL SELECT 'top3_agents_totals.csv', (SELECT count(*) FROM ({{top_agent_totals}}))
UNION ALL SELECT 'call_volume_by_date.csv', (SELECT count(*) FROM (SELECT call_date FROM loaded_calls GROUP BY call_date))
