-- Each assignment once per booking of it.
SELECT * FROM assignments JOIN bookings USING (assignment_id)
