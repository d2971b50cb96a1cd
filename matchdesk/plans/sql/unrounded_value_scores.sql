-- The score is null where a maximum that it needs is 0.
SELECT
    dimension, dimension_value, agent_id, attempts, confirmed,
    CASE dimension
        WHEN 'destination' THEN 40 * r + 30 * v + 30 * c
        WHEN 'lead_source' THEN 50 * r + 50 * v
        ELSE 60 * r + 40 * c
    END AS score
FROM (
    SELECT
        *,
        conversion_rate / nullif(max(conversion_rate) OVER same_value, 0) AS r,
        avg_revenue / nullif(max(avg_revenue) OVER same_value, 0) AS v,
        confirmed / nullif(max(confirmed) OVER same_value, 0) AS c
    FROM {{dimension_stats}}
    WHERE dimension_value IS NOT NULL
    WINDOW same_value AS (PARTITION BY dimension, dimension_value)
)
