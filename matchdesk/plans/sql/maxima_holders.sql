SELECT
    dimension, dimension_value, measure, agent_id,
    (agent_id IN (SELECT agent_id FROM agents)) IS TRUE AS on_roster,
    attempts, figure AS maximum, lead(figure) OVER best_first AS next_best
FROM (SELECT * REPLACE (confirmed::DOUBLE AS confirmed) FROM {{dimension_stats}})
UNPIVOT (figure FOR measure IN (conversion_rate, avg_revenue, confirmed))
WHERE dimension_value IS NOT NULL
    AND (measure != 'avg_revenue' OR dimension IN ('destination', 'lead_source'))
    AND (measure != 'confirmed' OR dimension != 'lead_source')
WINDOW best_first AS (
    PARTITION BY dimension, dimension_value, measure ORDER BY figure DESC, attempts DESC, agent_id NULLS FIRST
)
QUALIFY row_number() OVER best_first = 1
