SELECT *, (100 * confirmed + 20 * pooled_rate) / (attempts + 20) AS smoothed_rate
FROM (
    SELECT
        dimension, dimension_value, agent_id, attempts, confirmed,
        100 * sum(confirmed) OVER same_value / sum(attempts) OVER same_value AS pooled_rate
    FROM {{dimension_stats}}
    WINDOW same_value AS (PARTITION BY dimension, dimension_value)
)
