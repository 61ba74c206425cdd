"""Master table, headcounts, client files and erasure against plain loops."""

import csv
import os
from collections import defaultdict

import pytest

from helpers import agency, booking_row, bookings
from tables import bag, spark_bag
from tripfold.layout import AGENCY, BOOKINGS
from tripfold.operators.skew import split_by_asked
from tripfold.plans.erasure import erase_passengers, passengers
from tripfold.plans.keyed import clean_legs, dedupe_legs, keyed_trips
from tripfold.profiles import STRICT
from tripfold.sources.catalog import create_table_as


def clean(text):
    return (text or "").strip(" ").upper() or None


def name(text):
    return clean((text or "").replace("/", " "))


def low(*values):
    """Sort key with None first."""
    return [(v is not None, v) for v in values]


def headcount_by_loop(legs):
    of, there = defaultdict(list), defaultdict(set)
    for r in legs.collect():
        if r.departure.year <= 2027:
            of[r.PaxName, r.BookingRef].append(r)
    for traveller, own in of.items():
        own.sort(key=lambda r: r.departure)
        for a, b in zip(own, own[1:]):
            if clean(a.destination) and clean(a.destination) == clean(b.origin):
                for day in range(a.departure.toordinal(), b.departure.toordinal() + 1):
                    there[clean(a.ClientCode), clean(b.origin), day].add(traveller)
    periods = []
    for client, airport, day in sorted(there, key=lambda k: low(*k)):
        n = len(there[client, airport, day])
        if periods and periods[-1][:2] == [client, airport] and periods[-1][3:] == [day - 1, n]:
            periods[-1][3] = day
        else:
            periods.append([client, airport, day, day, n])
    return periods


def same_periods(found, expected):
    return bag((r.client, r.airport, r.first_day.toordinal(), r.last_day.toordinal(), r.travellers) for r in found.collect()) == bag(map(tuple, expected))


def files_with(folder, text):
    return [f for root, _, names in os.walk(folder) for f in names if text in open(os.path.join(root, f), "rb").read()]


@pytest.mark.parametrize("counters", [1, 1 << 22])
def test_rows_that_cannot_be_asked_for_are_set_apart(spark, counters):
    rows = spark.range(1000).selectExpr("CASE WHEN id > 9 THEN concat('p', id) END AS name", "'R1' AS ref")
    asked = rows.where("name IN ('p10', 'p11')")
    maybe, never = split_by_asked(rows, ["name", "ref"], asked, counters)
    assert spark_bag(maybe.unionAll(never)) == spark_bag(rows)
    assert maybe.where("name IN ('p10', 'p11')").count() == 2
    assert maybe.count() == (1000 if counters == 1 else 2)


def test_erasure(spark, scratch):
    # Made-up bookings for the test; a folder in the way gives the first table a path of its own.
    legs = [("TK1", "2024-01-01 10:00"), ("TK2", "bad")]
    source = bookings(spark, [booking_row(legs, pax=pax, ref=ref) for pax, ref in (
        ("GONE/ANN", "R1"), ("gone ann ", " r1"), ("GONE/ANN", "R2"), ("STAYS/BOB", "R1"), (None, "R1"), ("", "R1"), ("GONE/ANN", None))] * 2)
    spark.sql(f"CREATE DATABASE erasure_t LOCATION '{scratch}/wh'")
    os.makedirs(f"{scratch}/wh/source")
    tables = {"erasure_t.source": BOOKINGS, "erasure_t.trips": BOOKINGS, "erasure_t.office": AGENCY}
    create_table_as(source.coalesce(1), "erasure_t.source")
    create_table_as(keyed_trips(source, STRICT), "erasure_t.trips")
    create_table_as(agency(spark, [booking_row(legs, pax="STAYS BOB")]), "erasure_t.office")
    requests = passengers(bookings(spark, [booking_row([], pax=pax, ref=ref) for pax, ref in (("Gone Ann", "R1"), (None, "R1"), ("GONE", " "))]), BOOKINGS)
    assert requests.count() == 1
    kept = spark_bag(source.where("NOT coalesce(upper(trim(translate(PaxName, '/', ' '))) = 'GONE ANN' AND upper(trim(BookingRef)) = 'R1', false)"))
    assert files_with(f"{scratch}/wh", b"gone ann ")
    report = {tuple(r) for r in erase_passengers(spark, tables, requests).collect()}
    assert report == {("erasure_t.source", 14, 4, 10), ("erasure_t.trips", 7, 2, 5), ("erasure_t.office", 1, 0, 1)}
    assert spark_bag(spark.table("erasure_t.source")) == kept
    assert spark_bag(spark.table("erasure_t.trips")) == spark_bag(keyed_trips(spark.table("erasure_t.source"), STRICT))
    assert not files_with(f"{scratch}/wh", b"gone ann ")
    assert all(r.rows_removed == 0 for r in erase_passengers(spark, tables, requests).collect())
