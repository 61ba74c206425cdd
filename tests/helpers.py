"""Builders for small hand-made booking rows (values are made up for the tests)."""

from pyspark.sql.types import StringType, StructField, StructType

from tripfold.layout import AGENCY, BOOKINGS
from tripfold.plans.keyed import keyed_trips

BOOKING_SCHEMA = StructType([StructField(c, StringType()) for c in BOOKINGS.columns])
AGENCY_SCHEMA = StructType([StructField(c, StringType()) for c in AGENCY.columns]
                           + [StructField("source_file", StringType())])


def booking_row(legs, pax="PAX/ONE MR", ref="REF001", ticket="T1", client="C1",
                airline="TK", journey="RT", airports=None):
    """legs: list of (flight, departure); airports default to A0, A1, ..."""
    row = {c: None for c in BOOKINGS.columns}
    row.update(PaxName=pax, BookingRef=ref, ETicketNo=ticket, ClientCode=client,
               Airline=airline, JourneyType=journey)
    for i, (flight, dep) in enumerate(legs, start=1):
        row[BOOKINGS.flight(i)] = flight
        row[BOOKINGS.departure(i)] = dep
    aps = airports if airports is not None else [f"A{i}" for i in range(len(legs) + 1)]
    for i, a in enumerate(aps, start=1):
        row[BOOKINGS.airport(i)] = a
    return tuple(row[c] for c in BOOKINGS.columns)


def to_agency(row):
    d = dict(zip(BOOKINGS.columns, row))
    out = {"pax_name": d["PaxName"], "pnr_crs": d["BookingRef"], "pnr_airline": d["ClientCode"],
           "airlines": d["Airline"], "ticket_number": d["ETicketNo"]}
    for i in range(1, 7):
        out[AGENCY.flight(i)] = d[BOOKINGS.flight(i)]
        out[AGENCY.departure(i)] = d[BOOKINGS.departure(i)]
    for i in range(1, 8):
        out[AGENCY.airport(i)] = d[BOOKINGS.airport(i)]
    out["source_file"] = "wb.xlsx"
    return tuple(out[c] for c in [*AGENCY.columns, "source_file"])


def bookings(spark, rows):
    return spark.createDataFrame(rows, BOOKING_SCHEMA)


def agency(spark, rows):
    return spark.createDataFrame([to_agency(r) for r in rows], AGENCY_SCHEMA)


def flights_of(profile, trip_row):
    layout = AGENCY if profile == "agency" else BOOKINGS
    d = trip_row.asDict()
    return [d[c] for c in layout.flights if d[c] is not None]
