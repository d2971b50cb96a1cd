WITH seen AS {{pairs}}
SELECT request_id, COLUMNS('^unseen_'), agent_id, COLUMNS('_score$')
FROM (
    SELECT
        request_id,
        (destination IN (SELECT destination FROM seen)) IS NOT TRUE AS unseen_destination,
        (communication_method IN (SELECT communication_method FROM seen)) IS NOT TRUE AS unseen_communication_method,
        (lead_source IN (SELECT lead_source FROM seen)) IS NOT TRUE AS unseen_lead_source,
        (launch_location IN (SELECT launch_location FROM seen)) IS NOT TRUE AS unseen_launch_location
    FROM {{distinct_requests}}
)
JOIN {{best_agents}} USING (request_id)
WHERE agent_rank = 1
    AND (unseen_destination OR unseen_communication_method OR unseen_lead_source OR unseen_launch_location)
