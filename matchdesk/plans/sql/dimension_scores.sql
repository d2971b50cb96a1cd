WITH earned AS {{unrounded_value_scores}}
SELECT
    dimension, dimension_value, agent_id, attempts IS NOT NULL AS has_history,
    floor(coalesce(score, 30) * 100 + 0.500000001) / 100 AS score
FROM (
    SELECT *, unnest((SELECT list(agent_id) FROM agents)) AS agent_id
    FROM (SELECT DISTINCT dimension, dimension_value FROM earned)
)
LEFT JOIN earned USING (dimension, dimension_value, agent_id)
