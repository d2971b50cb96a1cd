WITH months AS (
    SELECT
        agent_id, date_trunc('month', assigned_at)::DATE AS month_start,
        count(*) AS total_assignments,
        count(*) FILTER (booking_status = 'Confirmed') AS confirmed,
        coalesce(sum(total_revenue) FILTER (booking_status = 'Confirmed'), 0)::DECIMAL(22, 2) AS revenue,
        (100000 * confirmed // total_assignments + 5) // 10 / 100 AS conversion_rate
    FROM agents JOIN assignments USING (agent_id) LEFT JOIN bookings USING (assignment_id)
    WHERE assigned_at IS NOT NULL
    GROUP BY agent_id, month_start
)
SELECT this.*, (100000 * sum(recent.confirmed) // sum(recent.total_assignments) + 5) // 10 / 100 AS trailing_rate
FROM months AS this
JOIN months AS recent
    ON recent.agent_id = this.agent_id
    AND recent.month_start BETWEEN this.month_start - INTERVAL 2 MONTHS AND this.month_start
GROUP BY ALL
