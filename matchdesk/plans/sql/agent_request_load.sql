WITH best AS {{best_agents}}
SELECT *, coalesce(first_count / nullif((SELECT count(DISTINCT request_id) FROM requests), 0), 0) AS first_share
FROM (
    SELECT
        agent_id,
        (SELECT count(*) FROM best WHERE best.agent_id = agents.agent_id AND agent_rank = 1) AS first_count,
        (SELECT count(*) FROM best WHERE best.agent_id = agents.agent_id) AS top_three_count,
        (SELECT count(*) FROM assignments WHERE assignments.agent_id = agents.agent_id) AS past_assignments
    FROM agents
)
