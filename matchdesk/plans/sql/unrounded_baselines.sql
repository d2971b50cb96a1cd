SELECT
    *,
    30 * rating / nullif(max(rating) OVER (), 0)
    + 30 * conversion_rate / greatest(max(conversion_rate) OVER (), 1)
    + 25 * avg_revenue / greatest(max(avg_revenue) OVER (), 1)
    + 15.0 * years_of_service / nullif(max(years_of_service) OVER (), 0) AS baseline
FROM {{overall_stats}}
