WITH
    later AS (SELECT row_number() OVER () AS request_id, * FROM {{pairs}} WHERE assigned_at >= TIMESTAMP '2080-07-01'),
    known_assignments AS (FROM assignments WHERE assigned_at < TIMESTAMP '2080-07-01'),
    known_bookings AS (FROM bookings WHERE booked_at < TIMESTAMP '2080-07-01')
SELECT
    assignment_id, booking_id, agent_id, COLUMNS('_score$'),
    CASE WHEN booking_status = 'Confirmed' THEN 1 ELSE 0 END AS is_confirmed
FROM (
    WITH assignments AS (FROM known_assignments), bookings AS (FROM known_bookings), requests AS (FROM later)
    FROM {{distinct_requests}} JOIN {{full_rankings}} USING (profile, agent_id)
)
