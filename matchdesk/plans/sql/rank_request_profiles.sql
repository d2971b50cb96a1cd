SELECT
    communication_method, lead_source, destination, launch_location, request_count, agent_rank, agent_id,
    COLUMNS('_score$')
FROM {{full_rankings}}
