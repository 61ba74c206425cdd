-- Per source and slot: filled slots and how many fall to each cleaning rule.
WITH s AS (
  SELECT 'bookings' AS source_table, 1 AS slot, FlightNumber1 AS flight, DepartureDateLocal1 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal1, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal1, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 2 AS slot, FlightNumber2 AS flight, DepartureDateLocal2 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal2, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal2, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 3 AS slot, FlightNumber3 AS flight, DepartureDateLocal3 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal3, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal3, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 4 AS slot, FlightNumber4 AS flight, DepartureDateLocal4 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal4, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal4, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 5 AS slot, FlightNumber5 AS flight, DepartureDateLocal5 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal5, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal5, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 6 AS slot, FlightNumber6 AS flight, DepartureDateLocal6 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal6, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal6, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'bookings' AS source_table, 7 AS slot, FlightNumber7 AS flight, DepartureDateLocal7 AS txt, CASE WHEN regexp_full_match(trim(DepartureDateLocal7, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(DepartureDateLocal7, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM bookings
UNION ALL
  SELECT 'booking_export' AS source_table, 1 AS slot, FlightNumber1 AS flight, CAST(DepartureDateLocal1 AS VARCHAR) AS txt, DepartureDateLocal1 AS parsed FROM booking_export
UNION ALL
  SELECT 'booking_export' AS source_table, 2 AS slot, FlightNumber2 AS flight, CAST(DepartureDateLocal2 AS VARCHAR) AS txt, DepartureDateLocal2 AS parsed FROM booking_export
UNION ALL
  SELECT 'booking_export' AS source_table, 3 AS slot, FlightNumber3 AS flight, CAST(DepartureDateLocal3 AS VARCHAR) AS txt, DepartureDateLocal3 AS parsed FROM booking_export
UNION ALL
  SELECT 'booking_export' AS source_table, 4 AS slot, FlightNumber4 AS flight, CAST(DepartureDateLocal4 AS VARCHAR) AS txt, DepartureDateLocal4 AS parsed FROM booking_export
UNION ALL
  SELECT 'booking_export' AS source_table, 5 AS slot, FlightNumber5 AS flight, CAST(DepartureDateLocal5 AS VARCHAR) AS txt, DepartureDateLocal5 AS parsed FROM booking_export
UNION ALL
  SELECT 'agency_bookings' AS source_table, 1 AS slot, s1_flt_no AS flight, s1_date AS txt, CASE WHEN regexp_full_match(trim(s1_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s1_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
UNION ALL
  SELECT 'agency_bookings' AS source_table, 2 AS slot, s2_flt_no AS flight, s2_date AS txt, CASE WHEN regexp_full_match(trim(s2_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s2_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
UNION ALL
  SELECT 'agency_bookings' AS source_table, 3 AS slot, s3_flt_no AS flight, s3_date AS txt, CASE WHEN regexp_full_match(trim(s3_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s3_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
UNION ALL
  SELECT 'agency_bookings' AS source_table, 4 AS slot, s4_flt_no AS flight, s4_date AS txt, CASE WHEN regexp_full_match(trim(s4_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s4_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
UNION ALL
  SELECT 'agency_bookings' AS source_table, 5 AS slot, s5_flt_no AS flight, s5_date AS txt, CASE WHEN regexp_full_match(trim(s5_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s5_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
UNION ALL
  SELECT 'agency_bookings' AS source_table, 6 AS slot, s6_flt_no AS flight, s6_date AS txt, CASE WHEN regexp_full_match(trim(s6_date, ' '), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?') THEN try_cast(replace(replace(trim(s6_date, ' '), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS parsed FROM agency_bookings
),
f AS (SELECT * FROM s WHERE coalesce(trim(flight, ' ') <> '', false) OR coalesce(trim(txt, ' ') <> '', false))
SELECT source_table, slot, count(*) AS filled,
       CAST(sum(CASE WHEN coalesce(trim(flight, ' ') <> '', false) THEN 0 ELSE 1 END) AS BIGINT) AS blank_flight,
       CAST(sum(CASE WHEN coalesce(trim(flight, ' ') <> '', false) AND regexp_replace(upper(trim(flight, ' ')), '^([A-Z]{2,3})0*([0-9]+)$', '\1\2') LIKE '%000' THEN 1 ELSE 0 END) AS BIGINT) AS placeholder,
       CAST(sum(CASE WHEN regexp_full_match(upper(trim(flight, ' ')), '[A-Z]{1,2}') THEN 1 ELSE 0 END) AS BIGINT) AS letter_only,
       CAST(sum(CASE WHEN parsed IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_departure,
       CAST(sum(CASE WHEN parsed IS NOT NULL AND NOT (year(parsed) BETWEEN 1990 AND 2100) THEN 1 ELSE 0 END) AS BIGINT)
         AS out_of_years
FROM f GROUP BY 1, 2
