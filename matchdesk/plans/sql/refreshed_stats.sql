WITH new_agents AS {{merged_agents}}, new_assignments AS {{merged_assignments}}, new_bookings AS {{merged_bookings}}
FROM (
    WITH agents AS (FROM new_agents), assignments AS (FROM new_assignments), bookings AS (FROM new_bookings)
    FROM {{stats_snapshot}}
)
