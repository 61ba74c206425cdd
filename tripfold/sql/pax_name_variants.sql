-- Names on one booking that differ only in case or surrounding spaces.
SELECT BookingRef, upper(trim(PaxName, ' ')) AS canonical, list_sort(list(DISTINCT PaxName)) AS variants,
       count(*) AS rows
FROM bookings WHERE PaxName IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT PaxName) >= 2
