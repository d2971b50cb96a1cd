SELECT * FROM bookings ANTI JOIN booking_changes USING (booking_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at)
FROM (SELECT DISTINCT ON (booking_id) * FROM booking_changes ORDER BY change_id DESC)
WHERE change_type != 'delete'
