-- Tickets under more than one passenger key.
SELECT trim(ETicketNo, ' ') AS ticket,
       count(DISTINCT struct_pack(p := PaxName, b := BookingRef)) AS keys,
       count(*) AS rows
FROM bookings
WHERE trim(ETicketNo, ' ') <> ''
GROUP BY 1
HAVING count(DISTINCT struct_pack(p := PaxName, b := BookingRef)) >= 2
