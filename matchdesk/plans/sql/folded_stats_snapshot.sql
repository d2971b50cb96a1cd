WITH
    folded_assignments AS (
        SELECT assignment_id, agent_id, lower(strip_accents(COLUMNS(['communication_method', 'lead_source'])))
        FROM assignments
    ),
    folded_bookings AS (
        SELECT
            assignment_id, total_revenue, lower(strip_accents(COLUMNS(['destination', 'launch_location']))),
            CASE lower(strip_accents(booking_status))
                WHEN 'confirmed' THEN 'Confirmed' WHEN 'cancelled' THEN 'Cancelled'
            END AS booking_status
        FROM bookings
    )
FROM (WITH assignments AS (FROM folded_assignments), bookings AS (FROM folded_bookings) FROM {{stats_snapshot}})
