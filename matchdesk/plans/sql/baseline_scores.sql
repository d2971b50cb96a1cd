SELECT
    agent_id, rating, years_of_service, conversion_rate, avg_revenue,
    floor(baseline * 100 + 0.500000001) / 100 AS baseline_quality_score
FROM {{unrounded_baselines}}
