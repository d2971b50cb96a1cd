WITH new_bookings AS {{merged_bookings}}
SELECT agent_id, total_assignments, confirmed, cancelled, conversion_rate, avg_revenue
FROM (WITH bookings AS (FROM new_bookings) FROM {{overall_stats}})
