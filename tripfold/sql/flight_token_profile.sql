-- Every distinct raw flight value and how each rule cleans or rejects it.
WITH cells AS (
  SELECT FlightNumber1 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber2 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber3 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber4 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber5 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber6 AS raw FROM bookings
UNION ALL
  SELECT FlightNumber7 AS raw FROM bookings
UNION ALL
  SELECT s1_flt_no FROM agency_bookings
UNION ALL
  SELECT s2_flt_no FROM agency_bookings
UNION ALL
  SELECT s3_flt_no FROM agency_bookings
UNION ALL
  SELECT s4_flt_no FROM agency_bookings
UNION ALL
  SELECT s5_flt_no FROM agency_bookings
UNION ALL
  SELECT s6_flt_no FROM agency_bookings
),
c AS (SELECT raw, count(*) AS occurrences, upper(trim(raw, ' ')) AS canonical FROM cells WHERE raw IS NOT NULL GROUP BY raw)
SELECT raw, occurrences, canonical,
       regexp_replace(canonical, '^([A-Z]{2,3})0*([0-9]+)$', '\1\2') AS normalized,
       regexp_replace(canonical, '^([A-Z]{2,3})\s*0*([0-9]+)$', '\1\2') AS spaced_normalized,
       CASE WHEN regexp_full_match(canonical, '[A-Z]{2,3}[0-9]+')
            THEN regexp_replace(canonical, '^([A-Z]{2,3})0*([0-9]+)$', '\1\2') ELSE raw END AS normalized_or_raw,
       regexp_replace(canonical, '^([A-Z]{2,3})0*([0-9]+)$', '\1\2') LIKE '%000' AS ends_000,
       regexp_full_match(canonical, '[A-Z]{2,3}0+') AS zero_placeholder,
       regexp_full_match(canonical, '[A-Z]{1,2}') AS letter_only,
       canonical = '' AS blank
FROM c
