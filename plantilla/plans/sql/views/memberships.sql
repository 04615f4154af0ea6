-- Who has booked on which named project.
-- uses: bookings
SELECT DISTINCT email, proyecto FROM bookings WHERE FILLED(proyecto)
