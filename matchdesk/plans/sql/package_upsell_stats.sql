SELECT
    agent_id, package_name,
    count(*) AS sale_count,
    count(*) / sum(count(*)) OVER (PARTITION BY agent_id) AS package_share,
    sum(total_revenue)::DECIMAL(22, 2) AS revenue,
    sum(norm) AS norm_revenue
FROM (
    SELECT *, avg(total_revenue) OVER (PARTITION BY destination) AS norm
    FROM {{pairs}}
    WHERE booking_status = 'Confirmed' AND total_revenue IS NOT NULL
)
SEMI JOIN agents USING (agent_id)
GROUP BY agent_id, package_name
