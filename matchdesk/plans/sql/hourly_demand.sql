SELECT
    date_trunc('hour', requested_at) AS hour_start, destination,
    count(*) AS request_count,
    count(*) FILTER (communication_method = 'Phone Call') AS phone_count,
    count(*) FILTER (lead_source = 'Organic') AS organic_count
FROM {{distinct_requests}}
WHERE requested_at IS NOT NULL
GROUP BY ALL
