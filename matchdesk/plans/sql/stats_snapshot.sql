SELECT * FROM {{dimension_stats}}
UNION ALL
SELECT 'overall', NULL, agent_id, total_assignments, confirmed, cancelled, conversion_rate, avg_revenue
FROM {{overall_stats}}
