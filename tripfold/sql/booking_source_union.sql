-- Text bookings and the typed short export stacked into one 7-slot text source.
SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, FlightNumber1, FlightNumber2, FlightNumber3, FlightNumber4, FlightNumber5, FlightNumber6, FlightNumber7, DepartureDateLocal1, DepartureDateLocal2, DepartureDateLocal3, DepartureDateLocal4, DepartureDateLocal5, DepartureDateLocal6, DepartureDateLocal7, Airport1, Airport2, Airport3, Airport4, Airport5, Airport6, Airport7, Airport8, 'bookings' AS source FROM bookings
UNION ALL
SELECT PaxName, BookingRef, ETicketNo, ClientCode, Airline, JourneyType, FlightNumber1, FlightNumber2, FlightNumber3, FlightNumber4, FlightNumber5, CAST(NULL AS VARCHAR) AS FlightNumber6, CAST(NULL AS VARCHAR) AS FlightNumber7, CAST(DepartureDateLocal1 AS VARCHAR) AS DepartureDateLocal1, CAST(DepartureDateLocal2 AS VARCHAR) AS DepartureDateLocal2, CAST(DepartureDateLocal3 AS VARCHAR) AS DepartureDateLocal3, CAST(DepartureDateLocal4 AS VARCHAR) AS DepartureDateLocal4, CAST(DepartureDateLocal5 AS VARCHAR) AS DepartureDateLocal5, CAST(NULL AS VARCHAR) AS DepartureDateLocal6, CAST(NULL AS VARCHAR) AS DepartureDateLocal7, Airport1, Airport2, Airport3, Airport4, Airport5, Airport6, CAST(NULL AS VARCHAR) AS Airport7, CAST(NULL AS VARCHAR) AS Airport8, 'booking_export' AS source FROM booking_export
