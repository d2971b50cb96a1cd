WITH scored AS (
    SELECT
        *,
        floor(
            (
                destination_weight * coalesce(at_destination, default_score)
                + communication_weight * coalesce(by_method, default_score)
                + lead_source_weight * coalesce(from_source, default_score)
                + launch_location_weight * coalesce(at_location, default_score)
                + baseline_weight * baseline
            ) * 100 + 0.500000001
        ) / 100 AS final_score
    FROM (SELECT *, unnest((SELECT list(weight_set_id) FROM weight_sets)) AS weight_set_id FROM {{earned_scores}})
    JOIN weight_sets USING (weight_set_id)
)
SELECT
    weight_set_id, communication_method, lead_source, destination, launch_location, agent_id, final_score,
    agent_id = standard_id AS same_as_standard
FROM scored
JOIN (SELECT profile, agent_id AS standard_id FROM {{full_rankings}} WHERE agent_rank = 1) USING (profile)
QUALIFY 1 = row_number() OVER (
    PARTITION BY weight_set_id, profile
    ORDER BY final_score DESC NULLS LAST, rating DESC NULLS LAST, years_of_service DESC NULLS LAST, agent_id
)
