WITH
    folded_assignments AS (
        SELECT assignment_id, agent_id, lower(strip_accents(COLUMNS(['communication_method', 'lead_source'])))
        FROM assignments
    ),
    folded_bookings AS (
        SELECT
            assignment_id, total_revenue, lower(strip_accents(COLUMNS(['destination', 'launch_location']))),
            CASE WHEN lower(strip_accents(booking_status)) = 'confirmed' THEN 'Confirmed' END AS booking_status
        FROM bookings
    ),
    folded_requests AS (
        SELECT
            request_id, customer_name,
            lower(strip_accents(COLUMNS(['communication_method', 'lead_source', 'destination', 'launch_location'])))
        FROM requests
    )
SELECT request_id, agent_id, COLUMNS('_score$')
FROM (
    WITH assignments AS (FROM folded_assignments), bookings AS (FROM folded_bookings),
        requests AS (FROM folded_requests)
    FROM {{best_agents}}
)
WHERE agent_rank = 1
