SELECT
    agent_id, destination,
    count(*) AS attempts,
    sum(weight) AS weighted_attempts,
    coalesce(sum(weight) FILTER (booking_status = 'Confirmed'), 0) AS weighted_confirmed,
    coalesce(100 * weighted_confirmed / nullif(weighted_attempts, 0), 0) AS weighted_rate
FROM (
    SELECT *, pow(0.5, (DATE '2081-01-01' - assigned_at::DATE) / 90) AS weight
    FROM {{pairs}}
    WHERE assigned_at < TIMESTAMP '2081-01-01'
)
GROUP BY agent_id, destination
