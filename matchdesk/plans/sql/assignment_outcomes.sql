SELECT
    assignments.assignment_id, agent_id, assigned_at,
    count(booked_at) AS timely_bookings,
    count(*) FILTER (booking_status = 'Confirmed') AS timely_confirmed,
    min(booked_at) AS first_booked_at
FROM assignments
LEFT JOIN bookings
    ON bookings.assignment_id = assignments.assignment_id
    AND booked_at BETWEEN assigned_at AND assigned_at + INTERVAL 14 DAYS
WHERE assigned_at IS NOT NULL
GROUP BY ALL
