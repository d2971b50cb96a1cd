WITH
    spaced AS (
        SELECT *, lag(requested_at) OVER (PARTITION BY customer_name ORDER BY requested_at, request_id) AS previous_at
        FROM {{distinct_requests}}
        WHERE requested_at IS NOT NULL AND customer_name != ''
    ),
    numbered AS (
        SELECT
            *,
            count(*) FILTER (requested_at > previous_at + INTERVAL 30 MINUTES)
                OVER (PARTITION BY customer_name ORDER BY requested_at, request_id) AS session_no
        FROM spaced
    )
SELECT
    customer_name, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS request_count,
    first(request_id ORDER BY requested_at, request_id) AS first_request_id
FROM numbered
GROUP BY customer_name, session_no
