"""Flight and date rules, SQL functions, reshaping and splitting."""

from datetime import datetime

from pyspark.sql import functions as F

from helpers import agency, booking_row, bookings
from tripfold.functions import flights
from tripfold.functions.departures import parse_departure
from tripfold.layout import AGENCY, BOOKINGS
from tripfold.operators.reshape import split_connections, unpivot_slots
from tripfold.plans.keyed import keyed_trips
from tripfold.profiles import AGENCY_PROFILE


def test_departure_shapes(spark):
    cases = {"2021-03-01": datetime(2021, 3, 1), "2021/03/01 10:00": datetime(2021, 3, 1, 10),
             " 2021-03-01T10:00:05 ": datetime(2021, 3, 1, 10, 0, 5),
             "2021-03-01 10:00:00.000": datetime(2021, 3, 1, 10), "01.03.2021 10:00": None,
             "2021-02-30 10:00:00": None, "2021-03": None, "2021-03-01 10": None, "TBA": None,
             "2021-03-01 24:00:00": None, "2021-03-01/10:00": None}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.t for r in df.select("x", parse_departure("x", years=None).alias("t")).collect()}
    assert got == cases


def test_unpivot_tolerates_missing_slots(spark):
    short = bookings(spark, [booking_row([("TK1", "2021-03-10 10:00:00")])]).drop(
        "FlightNumber7", "DepartureDateLocal7", "Airport8")
    legs = unpivot_slots(short, BOOKINGS)
    assert legs.count() == 7 and legs.where("slot = 7").first().flight is None


def test_split_connections(spark):
    one = booking_row([("TK1", "2021-03-10 10:00:00")], pax="A", airports=["IST", "FRA"])
    two = booking_row([("TK1", "2021-03-10 10:00:00"), ("TK2", "2021-03-10 14:00:00")], pax="B",
                      airports=["IST", "FRA", "LHR"])
    three = booking_row([("TK1", "2021-03-10 10:00:00"), ("TK2", "2021-03-10 14:00:00"),
                         ("TK3", "2021-03-10 18:00:00")], pax="C", airports=["IST", "FRA", "LHR", "JFK"])
    trips = keyed_trips(agency(spark, [one, two, three]), AGENCY_PROFILE)
    split = split_connections(trips, AGENCY)
    counts = {r.pax_name: r["count"] for r in split.groupBy("pax_name").count().collect()}
    assert counts == {"A": 1, "B": 2, "C": 2}
    every = split_connections(trips, AGENCY, all_legs=True)
    counts = {r.pax_name: r["count"] for r in every.groupBy("pax_name").count().collect()}
    assert counts == {"A": 1, "B": 2, "C": 3}
    legs_in = trips.select(sum(F.col(c).isNotNull().cast("int") for c in AGENCY.flights).alias("n"))
    legs_out = every.select(sum(F.col(c).isNotNull().cast("int") for c in AGENCY.flights).alias("n"))
    assert legs_in.agg(F.sum("n")).first()[0] == legs_out.agg(F.sum("n")).first()[0]
    c2 = every.where("pax_name = 'C' and s1_flt_no = 'TK2'").first()
    assert (c2.airport_1, c2.airport_2, c2.airport_3) == ("FRA", "LHR", None)
