SELECT agent_id, dimension_value AS launch_location, attempts, confirmed, conversion_rate
FROM {{dimension_stats}}
WHERE dimension = 'launch_location'
