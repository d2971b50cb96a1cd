SELECT
    request_id,
    (SELECT coalesce(max(assignment_id), 0) FROM assignments) + row_number() OVER (ORDER BY request_id)
        AS assignment_id,
    agent_id, customer_name, communication_method, lead_source, requested_at AS assigned_at
FROM {{distinct_requests}}
LEFT JOIN (SELECT request_id, agent_id FROM {{best_agents}} WHERE agent_rank = 1) USING (request_id)
WHERE (length(customer_name) > 100 OR length(communication_method) > 20 OR length(lead_source) > 20) IS NOT TRUE
