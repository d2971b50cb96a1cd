WITH new_bookings AS {{merged_bookings}}
SELECT 'published' AS stage, * FROM {{catalog_objects}}
UNION ALL
SELECT 'changed', * FROM (WITH bookings AS (FROM new_bookings) FROM {{catalog_objects}})
