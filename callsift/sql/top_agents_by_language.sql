SELECT language, CAST(rank AS INTEGER) AS rank, agent_id, calls FROM (
  SELECT language, agent_id, calls,
         row_number() OVER (PARTITION BY language ORDER BY calls DESC, agent_id) AS rank
  FROM (SELECT language, agent_id, count(*) AS calls FROM loaded_calls
        WHERE language IS NOT NULL AND agent_id IS NOT NULL GROUP BY language, agent_id)
) WHERE rank <= 3
