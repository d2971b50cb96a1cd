SELECT agent_id, dimension_value AS communication_method, attempts, confirmed, conversion_rate
FROM {{dimension_stats}}
WHERE dimension = 'communication_method'
