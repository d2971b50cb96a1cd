-- The area under the curve follows from the confirmed rows' mean ranks.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY score_name ORDER BY score) + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2
            AS mean_rank
    FROM {{backtest_scores}} UNPIVOT (score FOR score_name IN (COLUMNS('_score$')))
)
SELECT
    score_name,
    count(*) FILTER (is_confirmed = 1) AS confirmed,
    count(*) FILTER (is_confirmed = 0) AS failed,
    (sum(mean_rank) FILTER (is_confirmed = 1) - confirmed * (confirmed + 1) / 2) / nullif(confirmed * failed, 0) AS auc,
    avg(score) FILTER (is_confirmed = 1) AS mean_confirmed_score,
    avg(score) FILTER (is_confirmed = 0) AS mean_failed_score
FROM (
    VALUES ('destination_score'), ('communication_score'), ('lead_source_score'), ('launch_location_score'),
        ('baseline_quality_score'), ('final_score')
) AS score_names (score_name)
LEFT JOIN ranked USING (score_name)
GROUP BY score_name
