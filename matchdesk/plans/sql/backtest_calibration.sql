-- The ends of a Wilson interval are the two roots p of (share - p)^2 = z^2 p (1 - p) / attempts.
SELECT
    score_from, attempts, confirmed,
    (100000 * confirmed // attempts + 5) // 10 / 100 AS conversion_rate,
    100 * (b - sqrt(b * b - 4 * a * share * share)) / (2 * a) AS rate_low,
    100 * (b + sqrt(b * b - 4 * a * share * share)) / (2 * a) AS rate_high
FROM (
    SELECT
        5 * floor(final_score / 5)::BIGINT AS score_from,
        count(*) AS attempts,
        count(*) FILTER (is_confirmed = 1) AS confirmed,
        confirmed / attempts AS share,
        1 + 1.96 * 1.96 / attempts AS a,
        2 * share + a - 1 AS b
    FROM {{backtest_scores}}
    WHERE final_score IS NOT NULL
    GROUP BY score_from
)
