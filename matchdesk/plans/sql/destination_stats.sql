SELECT agent_id, dimension_value AS destination, attempts, confirmed, conversion_rate, avg_revenue
FROM {{dimension_stats}}
WHERE dimension = 'destination'
