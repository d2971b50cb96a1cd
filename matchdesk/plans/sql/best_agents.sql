SELECT request_id, agent_rank, customer_name, agent_id, agent_name, rating, years_of_service, COLUMNS('_score$')
FROM {{distinct_requests}}
JOIN {{full_rankings}} USING (profile)
WHERE agent_rank <= 3
