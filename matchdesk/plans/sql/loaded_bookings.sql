SELECT
    line_id, fields[1]::BIGINT AS booking_id, fields[2]::BIGINT AS assignment_id, fields[3] AS booking_status,
    fields[4] AS destination, fields[5] AS launch_location, fields[6] AS package_name,
    fields[7]::DECIMAL(12, 2) AS total_revenue, fields[8]::TIMESTAMP AS booked_at
FROM {{screened_tuples}}
WHERE target_table = 'bookings' AND reason IS NULL
