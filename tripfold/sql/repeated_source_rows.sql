-- Booking rows delivered at least twice, with their number of copies.
SELECT *, count(*) AS copies
FROM bookings
GROUP BY ALL
HAVING count(*) >= 2
