SELECT
    CASE grouping(department_name, manager_name) WHEN 0 THEN 'team' WHEN 1 THEN 'department' ELSE 'company' END
        AS level,
    department_name, manager_name,
    count(*) AS agent_count,
    sum(total_assignments)::BIGINT AS total_assignments,
    sum(confirmed)::BIGINT AS confirmed,
    sum(cancelled)::BIGINT AS cancelled,
    coalesce((100000 * sum(confirmed) // nullif(sum(total_assignments), 0) + 5) // 10 / 100, 0) AS conversion_rate,
    coalesce(sum(earned), 0)::DECIMAL(22, 2) AS revenue,
    avg(agents.rating) AS avg_rating
FROM agents
JOIN {{overall_stats}} USING (agent_id)
LEFT JOIN (
    SELECT agent_id, sum(total_revenue) AS earned FROM {{pairs}} WHERE booking_status = 'Confirmed' GROUP BY agent_id
) USING (agent_id)
GROUP BY ROLLUP (department_name, manager_name)
HAVING count(*) > 0
