SELECT
    agent_id,
    floor(baseline * 100 + 0.500000001) / 100 AS baseline_quality_score,
    floor((22.5 + baseline / 4) * 100 + 0.500000001) / 100 AS final_score,
    best_rank, worst_rank
FROM {{unrounded_baselines}}
LEFT JOIN (
    SELECT agent_id, min(agent_rank) AS best_rank, max(agent_rank) AS worst_rank
    FROM {{full_rankings}}
    GROUP BY agent_id
) USING (agent_id)
WHERE total_assignments = 0
