-- One row per filled flight slot, values unchanged.
WITH slots AS (
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 1 AS slot, FlightNumber1 AS flight, DepartureDateLocal1 AS departure_text, Airport1 AS origin, Airport2 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 2 AS slot, FlightNumber2 AS flight, DepartureDateLocal2 AS departure_text, Airport2 AS origin, Airport3 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 3 AS slot, FlightNumber3 AS flight, DepartureDateLocal3 AS departure_text, Airport3 AS origin, Airport4 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 4 AS slot, FlightNumber4 AS flight, DepartureDateLocal4 AS departure_text, Airport4 AS origin, Airport5 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 5 AS slot, FlightNumber5 AS flight, DepartureDateLocal5 AS departure_text, Airport5 AS origin, Airport6 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 6 AS slot, FlightNumber6 AS flight, DepartureDateLocal6 AS departure_text, Airport6 AS origin, Airport7 AS destination FROM bookings
UNION ALL
  SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, 7 AS slot, FlightNumber7 AS flight, DepartureDateLocal7 AS departure_text, Airport7 AS origin, Airport8 AS destination FROM bookings
)
SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, slot, flight, departure_text, origin, destination
FROM slots WHERE trim(flight, ' ') <> ''
