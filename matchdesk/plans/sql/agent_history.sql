SELECT
    agent_id, first_name || ' ' || last_name AS agent_name, assignment_id, assigned_at, booking_id, booking_status,
    CASE WHEN booking_status = 'Confirmed' THEN 1 ELSE 0 END AS is_confirmed,
    CASE WHEN booking_status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled,
    CASE WHEN booking_status = 'Confirmed' THEN total_revenue END AS confirmed_revenue
FROM agents LEFT JOIN assignments USING (agent_id) LEFT JOIN bookings USING (assignment_id)
