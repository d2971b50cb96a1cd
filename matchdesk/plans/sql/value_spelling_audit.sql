SELECT
    *,
    first(dimension_value) OVER (PARTITION BY dimension, folded_value ORDER BY row_count DESC, dimension_value)
        AS usual_value
FROM (
    SELECT
        dimension, dimension_value, count(*) AS row_count,
        trim(regexp_replace(lower(strip_accents(dimension_value)), ' +', ' ', 'g'), ' ') AS folded_value
    FROM (
        FROM assignments UNPIVOT (dimension_value FOR dimension IN (communication_method, lead_source))
        UNION ALL BY NAME
        FROM bookings UNPIVOT (dimension_value FOR dimension IN (destination, launch_location))
    )
    GROUP BY dimension, dimension_value
)
