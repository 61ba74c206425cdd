-- The first page (20 rows) of bookings in a total order.
SELECT *, row_number() OVER (ORDER BY BookingRef NULLS FIRST, PaxName NULLS FIRST, ETicketNo NULLS FIRST, ClientCode NULLS FIRST, Airline NULLS FIRST, JourneyType NULLS FIRST, FlightNumber1 NULLS FIRST, FlightNumber2 NULLS FIRST, FlightNumber3 NULLS FIRST, FlightNumber4 NULLS FIRST, FlightNumber5 NULLS FIRST, FlightNumber6 NULLS FIRST, FlightNumber7 NULLS FIRST, DepartureDateLocal1 NULLS FIRST, DepartureDateLocal2 NULLS FIRST, DepartureDateLocal3 NULLS FIRST, DepartureDateLocal4 NULLS FIRST, DepartureDateLocal5 NULLS FIRST, DepartureDateLocal6 NULLS FIRST, DepartureDateLocal7 NULLS FIRST, Airport1 NULLS FIRST, Airport2 NULLS FIRST, Airport3 NULLS FIRST, Airport4 NULLS FIRST, Airport5 NULLS FIRST, Airport6 NULLS FIRST, Airport7 NULLS FIRST, Airport8 NULLS FIRST) AS position
FROM bookings QUALIFY position <= 20
