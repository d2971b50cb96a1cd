SELECT
    this.assignment_id, this.agent_id, this.assigned_at,
    count(earlier.assignment_id) AS prior_assignments,
    count(*) FILTER (booking_status = 'Confirmed') AS prior_confirmed,
    coalesce((100000 * prior_confirmed // nullif(prior_assignments, 0) + 5) // 10 / 100, 0) AS prior_conversion_rate,
    coalesce(avg(total_revenue) FILTER (booking_status = 'Confirmed'), 0) AS prior_avg_revenue
FROM assignments AS this
LEFT JOIN assignments AS earlier ON earlier.agent_id = this.agent_id AND earlier.assigned_at < this.assigned_at
LEFT JOIN bookings ON bookings.assignment_id = earlier.assignment_id AND booked_at < this.assigned_at
WHERE this.agent_id IS NOT NULL AND this.assigned_at IS NOT NULL
GROUP BY this.assignment_id, this.agent_id, this.assigned_at
