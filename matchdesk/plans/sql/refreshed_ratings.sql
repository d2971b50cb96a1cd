SELECT
    agent_id,
    agents.rating AS old_rating,
    count(stars) AS rating_count,
    coalesce((100 * sum(stars) // count(stars) + 5) // 10 / 10, agents.rating) AS rating
FROM agents
LEFT JOIN assignments USING (agent_id)
LEFT JOIN (
    SELECT DISTINCT ON (assignment_id) assignment_id, stars
    FROM service_ratings
    WHERE stars BETWEEN 1 AND 5
    ORDER BY rated_at DESC NULLS LAST, rating_id DESC
) USING (assignment_id)
GROUP BY agent_id, agents.rating
