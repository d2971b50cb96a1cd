WITH
    new_agents AS {{merged_agents}}, new_assignments AS {{merged_assignments}}, new_bookings AS {{merged_bookings}},
    fresh AS (WITH agents AS (FROM new_agents), assignments AS (FROM new_assignments) FROM {{refreshed_ratings}}),
    rated_agents AS (SELECT new_agents.* REPLACE (fresh.rating AS rating) FROM new_agents JOIN fresh USING (agent_id))
SELECT
    communication_method, lead_source, destination, launch_location, request_count, agent_rank, agent_id, rating,
    COLUMNS('_score$')
FROM (
    WITH agents AS (FROM rated_agents), assignments AS (FROM new_assignments), bookings AS (FROM new_bookings)
    FROM {{full_rankings}}
)
WHERE agent_rank <= 3
