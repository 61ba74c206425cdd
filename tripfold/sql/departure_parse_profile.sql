-- Every distinct raw departure text, parsed, with the year windows of the profiles.
WITH cells AS (
  SELECT DepartureDateLocal1 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal2 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal3 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal4 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal5 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal6 AS departure_text FROM bookings
UNION ALL
  SELECT DepartureDateLocal7 AS departure_text FROM bookings
UNION ALL
  SELECT s1_date FROM agency_bookings
UNION ALL
  SELECT s2_date FROM agency_bookings
UNION ALL
  SELECT s3_date FROM agency_bookings
UNION ALL
  SELECT s4_date FROM agency_bookings
UNION ALL
  SELECT s5_date FROM agency_bookings
UNION ALL
  SELECT s6_date FROM agency_bookings
),
c AS (
  SELECT departure_text AS raw, count(*) AS occurrences FROM cells WHERE departure_text IS NOT NULL GROUP BY 1
),
p AS (SELECT raw, occurrences, CASE WHEN regexp_full_match(trim(raw, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(raw, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM c)
SELECT raw, occurrences, parsed, CAST(parsed AS DATE) AS day,
       coalesce(year(parsed) BETWEEN 1990 AND 2100, false) AS in_strict,
       coalesce(year(parsed) BETWEEN 1990 AND 2027, false) AS in_agency
FROM p
