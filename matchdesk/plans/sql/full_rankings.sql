-- Every agent's weighted points, rounded scores and rank for every requested profile.
SELECT
    *,
    row_number() OVER (
        PARTITION BY profile
        ORDER BY final_score DESC NULLS LAST, rating DESC NULLS LAST, years_of_service DESC NULLS LAST, agent_id
    ) AS agent_rank
FROM (
    SELECT
        *,
        0.25 * coalesce(at_destination, 30) AS destination_points,
        0.20 * coalesce(by_method, 30) AS communication_points,
        0.15 * coalesce(from_source, 30) AS lead_source_points,
        0.15 * coalesce(at_location, 30) AS launch_location_points,
        0.25 * baseline AS baseline_points,
        floor(coalesce(at_destination, 30) * 100 + 0.500000001) / 100 AS destination_score,
        floor(coalesce(by_method, 30) * 100 + 0.500000001) / 100 AS communication_score,
        floor(coalesce(from_source, 30) * 100 + 0.500000001) / 100 AS lead_source_score,
        floor(coalesce(at_location, 30) * 100 + 0.500000001) / 100 AS launch_location_score,
        floor(baseline * 100 + 0.500000001) / 100 AS baseline_quality_score,
        floor(
            (destination_points + communication_points + lead_source_points + launch_location_points + baseline_points)
            * 100 + 0.500000001
        ) / 100 AS final_score
    FROM {{earned_scores}}
)
