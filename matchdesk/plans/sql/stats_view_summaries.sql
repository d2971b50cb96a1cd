SELECT
    view_name,
    count(attempts) AS row_count,
    coalesce(sum(attempts), 0)::BIGINT AS attempts,
    coalesce(sum(confirmed), 0)::BIGINT AS confirmed,
    max(conversion_rate) AS max_conversion_rate
FROM (
    VALUES ('v_agent_overall_stats', 'overall'), ('v_agent_destination_stats', 'destination'),
        ('v_agent_comm_stats', 'communication_method'), ('v_agent_lead_stats', 'lead_source'),
        ('v_agent_location_stats', 'launch_location')
) AS views (view_name, dimension)
LEFT JOIN {{stats_snapshot}} USING (dimension)
GROUP BY view_name
