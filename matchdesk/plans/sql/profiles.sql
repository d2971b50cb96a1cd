SELECT communication_method, lead_source, destination, launch_location, count(DISTINCT request_id) AS request_count
FROM requests
GROUP BY ALL
