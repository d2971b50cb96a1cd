-- The statistics of all four dimensions, in long form.
SELECT
    dimension, dimension_value, agent_id,
    count(*) AS attempts,
    count(*) FILTER (booking_status = 'Confirmed') AS confirmed,
    count(*) FILTER (booking_status = 'Cancelled') AS cancelled,
    (100000 * confirmed // attempts + 5) // 10 / 100 AS conversion_rate,
    coalesce(avg(total_revenue) FILTER (booking_status = 'Confirmed'), 0) AS avg_revenue
FROM {{pairs}}
UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (destination, communication_method, lead_source, launch_location)
)
GROUP BY dimension, dimension_value, agent_id
