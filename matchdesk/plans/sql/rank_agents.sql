WITH requests AS (
    SELECT
        1 AS request_id, 'Phone Call' AS communication_method, 'Organic' AS lead_source, 'Mars' AS destination,
        'Orvane Flats Spaceport' AS launch_location
)
SELECT agent_rank, 'Ilvra Tessomek' AS customer_name, agent_id, agent_name, rating, years_of_service, COLUMNS('_score$')
FROM {{full_rankings}}
