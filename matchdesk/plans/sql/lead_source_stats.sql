SELECT agent_id, dimension_value AS lead_source, attempts, confirmed, conversion_rate, avg_revenue
FROM {{dimension_stats}}
WHERE dimension = 'lead_source'
