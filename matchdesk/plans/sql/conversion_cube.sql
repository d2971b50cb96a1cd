SELECT
    grouping(communication_method, lead_source, destination, launch_location)::INT AS rolled_up,
    communication_method, lead_source, destination, launch_location,
    count(*) AS attempts,
    count(*) FILTER (booking_status = 'Confirmed') AS confirmed,
    (100000 * confirmed // attempts + 5) // 10 / 100 AS conversion_rate,
    coalesce(sum(total_revenue) FILTER (booking_status = 'Confirmed'), 0)::DECIMAL(22, 2) AS revenue
FROM {{pairs}}
GROUP BY CUBE (communication_method, lead_source, destination, launch_location)
HAVING count(*) > 0
