SELECT
    agent_id, first_name, last_name, rating, years_of_service,
    count(assignment_id) AS total_assignments,
    count(*) FILTER (booking_status = 'Confirmed') AS confirmed,
    count(*) FILTER (booking_status = 'Cancelled') AS cancelled,
    coalesce((100000 * confirmed // nullif(total_assignments, 0) + 5) // 10 / 100, 0) AS conversion_rate,
    coalesce(avg(total_revenue) FILTER (booking_status = 'Confirmed'), 0) AS avg_revenue
FROM agents LEFT JOIN assignments USING (agent_id) LEFT JOIN bookings USING (assignment_id)
GROUP BY agent_id, first_name, last_name, rating, years_of_service
