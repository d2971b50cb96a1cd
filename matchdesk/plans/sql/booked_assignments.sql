SELECT
    assignment_id, booking_id, agent_id, assigned_at, communication_method, lead_source, destination,
    launch_location, booking_status, total_revenue
FROM {{pairs}}
