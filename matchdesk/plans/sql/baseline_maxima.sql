SELECT
    max(rating) AS max_rating, max(years_of_service) AS max_years,
    max(conversion_rate) AS max_conversion_rate, max(avg_revenue) AS max_avg_revenue
FROM {{overall_stats}}
