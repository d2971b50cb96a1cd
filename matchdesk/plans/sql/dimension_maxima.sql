SELECT
    dimension, dimension_value,
    count(attempts) > 0 AS has_history,
    coalesce(max(conversion_rate), 1) AS max_conversion_rate,
    CASE WHEN dimension IN ('destination', 'lead_source') THEN coalesce(max(avg_revenue), 1) END AS max_avg_revenue,
    CASE WHEN dimension != 'lead_source' THEN coalesce(max(confirmed), 1) END AS max_confirmed
FROM (
    SELECT DISTINCT dimension, dimension_value
    FROM requests
    UNPIVOT INCLUDE NULLS (
        dimension_value FOR dimension IN (destination, communication_method, lead_source, launch_location)
    )
)
LEFT JOIN {{dimension_stats}} USING (dimension, dimension_value)
GROUP BY dimension, dimension_value
