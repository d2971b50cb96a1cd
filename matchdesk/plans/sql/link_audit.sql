SELECT 'idle_agent' AS finding, count(*) AS row_count FROM agents ANTI JOIN assignments USING (agent_id)
UNION ALL
SELECT 'null_agent', count(*) FROM assignments WHERE agent_id IS NULL
UNION ALL
SELECT 'unknown_agent', count(agent_id) FROM assignments ANTI JOIN agents USING (agent_id)
UNION ALL
SELECT 'unbooked_assignment', count(*) FROM assignments ANTI JOIN bookings USING (assignment_id)
UNION ALL
SELECT 'multi_booked_assignment', count(*) FROM (SELECT 1 FROM {{pairs}} GROUP BY assignment_id HAVING count(*) > 1)
UNION ALL
SELECT 'orphan_booking', count(*) FROM bookings ANTI JOIN assignments USING (assignment_id)
UNION ALL
SELECT 'repeated_booking', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) FROM bookings
UNION ALL
SELECT 'confirmed_without_revenue', count(*) FROM bookings WHERE booking_status = 'Confirmed' AND total_revenue IS NULL
