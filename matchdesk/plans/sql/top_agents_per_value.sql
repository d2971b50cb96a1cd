SELECT
    dimension, dimension_value,
    row_number() OVER (
        PARTITION BY dimension, dimension_value
        ORDER BY score DESC, rating DESC NULLS LAST, years_of_service DESC NULLS LAST, agent_id
    ) AS specialist_rank,
    agent_id, score, attempts, confirmed
FROM {{dimension_scores}}
JOIN {{dimension_stats}} USING (dimension, dimension_value, agent_id)
JOIN agents USING (agent_id)
QUALIFY specialist_rank <= 5
