WITH asked AS {{distinct_requests}}
SELECT request_id, agent_id, agent_rank, final_score
FROM asked
LEFT JOIN (
    SELECT DISTINCT ON (request_id) request_id, ranked.agent_id, agent_rank, final_score
    FROM asked
    JOIN {{full_rankings}} AS ranked USING (profile)
    ANTI JOIN agent_absences AS away
        ON away.agent_id = ranked.agent_id AND starts_at <= requested_at
        AND coalesce(ends_at, 'infinity') > requested_at
    ORDER BY agent_rank
) USING (request_id)
