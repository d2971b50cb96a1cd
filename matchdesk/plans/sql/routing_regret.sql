WITH requests AS (SELECT row_number() OVER () AS request_id, * FROM {{pairs}})
SELECT
    date_trunc('month', assigned_at)::DATE AS month_start,
    count(*) AS pair_count,
    count(*) FILTER (agent_rank = 1) AS best_agent_count,
    avg(final_score) AS avg_assigned_score,
    avg(best_score) AS avg_best_score
FROM {{distinct_requests}}
JOIN (SELECT *, max(final_score) OVER (PARTITION BY profile) AS best_score FROM {{full_rankings}})
    USING (profile, agent_id)
WHERE final_score IS NOT NULL
GROUP BY month_start
