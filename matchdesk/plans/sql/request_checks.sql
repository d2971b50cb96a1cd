SELECT
    request_id,
    count(*) AS copies,
    coalesce(length(customer_name), 0) NOT BETWEEN 1 AND 100 AS bad_name,
    coalesce(communication_method, '') NOT IN ('Phone Call', 'Text') AS bad_method,
    coalesce(lead_source, '') NOT IN ('Organic', 'Bought') AS bad_lead_source,
    coalesce(destination, '') = '' AS bad_destination,
    coalesce(launch_location, '') = '' AS bad_launch_location,
    NOT (bad_name OR bad_method OR bad_lead_source OR bad_destination OR bad_launch_location) AS is_valid
FROM requests
GROUP BY request_id, customer_name, communication_method, lead_source, destination, launch_location
