SELECT
    communication_method, lead_source, destination, launch_location,
    replace(part, '_points', '') AS component,
    max(agent_id) FILTER (agent_rank = 1) AS best_agent_id,
    max(agent_id) FILTER (agent_rank = 2) AS runner_up_id,
    max(points) FILTER (agent_rank = 1) AS best_points,
    max(points) FILTER (agent_rank = 2) AS runner_up_points
FROM (FROM {{full_rankings}} WHERE agent_rank <= 2)
UNPIVOT INCLUDE NULLS (points FOR part IN (COLUMNS('_points$')))
GROUP BY ALL
