WITH
    new_agents AS {{merged_agents}},
    new_assignments AS {{merged_assignments}},
    new_bookings AS {{merged_bookings}},
    old_rankings AS {{full_rankings}},
    new_rankings AS (
        WITH agents AS (FROM new_agents), assignments AS (FROM new_assignments), bookings AS (FROM new_bookings)
        FROM {{full_rankings}}
    )
SELECT
    asked.* EXCLUDE (profile),
    was.agent_id AS old_agent_id, was.final_score AS old_final_score,
    now.agent_id AS new_agent_id, now.final_score AS new_final_score,
    moved.agent_rank AS old_agent_new_rank,
    was.agent_id IS DISTINCT FROM now.agent_id AS winner_changed
FROM (SELECT *, [communication_method, lead_source, destination, launch_location] AS profile FROM {{profiles}}) AS asked
LEFT JOIN old_rankings AS was ON was.profile = asked.profile AND was.agent_rank = 1
LEFT JOIN new_rankings AS now ON now.profile = asked.profile AND now.agent_rank = 1
LEFT JOIN new_rankings AS moved ON moved.profile = asked.profile AND moved.agent_id = was.agent_id
