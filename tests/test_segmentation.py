"""The distributed trip numbering equals the single-window form (brute force)
on random data with hot keys, NULL keys and ties, for every break rule."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripfold.layout import MissingHeaderColumn
from tripfold.operators.segment import (
    backward_or_gap,
    day_gap,
    forward_gap,
    number_parts,
    number_trips,
    number_trips_per_key,
)
from tripfold.plans import keyed
from tripfold.profiles import AGENCY_PROFILE, STRICT
from helpers import booking_row, bookings
from tables import data_dir, spark_bag


def random_legs(spark, n=4000, seed=11):
    rnd = random.Random(seed)
    base = datetime(2021, 1, 1)
    rows, seen = [], set()
    keys = [("HOT", "G0")] * 8 + [(None, "R1"), ("P", None), (None, None)] + \
           [(f"P{i}", f"R{i % 7}") for i in range(40)]
    while len(rows) < n:
        k = rnd.choice(keys)
        dep = base + timedelta(minutes=30 * rnd.randrange(0, 20000))
        if (k, dep) in seen:
            continue
        seen.add((k, dep))
        rows.append((k[0], k[1], rnd.randint(1, 7), dep, rnd.choice(["IST", "FRA", None])))
    return spark.createDataFrame(rows, "pax string, ref string, slot int, departure timestamp_ntz, "
                                       "destination string")


@pytest.mark.parametrize("rule,order,buckets", [
    ("strict", ["slot", "departure"], lambda: [F.col("slot"), F.to_date("departure")]),
    ("forward", ["slot", "departure"], lambda: [F.col("slot"), F.to_date("departure")]),
    ("time", ["departure", "slot"], lambda: [F.to_date("departure")]),
])
def test_bucketed_equals_per_key(spark, rule, order, buckets):
    legs = random_legs(spark)
    breaks = backward_or_gap(36) if rule == "strict" else forward_gap(36)
    a = number_trips(legs, ["pax", "ref"], order, "departure", buckets(), breaks, ("destination",))
    b = number_trips_per_key(legs, ["pax", "ref"], order, "departure", breaks, ("destination",))
    assert spark_bag(a) == spark_bag(b.select(*a.columns))


@pytest.mark.parametrize("crowded,spread", [(500, {("HOT", "G0")}), (10**6, set())])
def test_only_crowded_keys_are_spread(spark, crowded, spread):
    legs, key, order = random_legs(spark), ["pax", "ref"], ["slot", "departure"]
    few, many = number_parts(legs, key, order, "departure", [F.col("slot"), F.to_date("departure")],
                             backward_or_gap(36), ("destination",), crowded=crowded)
    assert {tuple(r) for r in many.select(*key).distinct().collect()} == spread
    assert spark_bag(few.unionAll(many)) == spark_bag(
        number_trips_per_key(legs, key, order, "departure", backward_or_gap(36), ("destination",)).select(*few.columns))


def test_day_rule_on_dates(spark):
    rnd = random.Random(3)
    rows = {(rnd.choice(["B1", "B2", None]), datetime(2020, 1, 1).date() + timedelta(days=rnd.randrange(900)))
            for _ in range(1500)}
    days = spark.createDataFrame(sorted(rows, key=str), "ref string, day date")
    a = number_trips(days, ["ref"], ["day"], "day", [F.year("day")], day_gap(1))
    b = number_trips_per_key(days, ["ref"], ["day"], "day", day_gap(1))
    assert spark_bag(a) == spark_bag(b.select(*a.columns))


def test_trip_numbers_and_positions_are_dense(spark):
    legs = random_legs(spark, n=1500, seed=5)
    out = number_trips(legs, ["pax", "ref"], ["slot", "departure"], "departure",
                       [F.col("slot"), F.to_date("departure")], backward_or_gap(36))
    per_trip = out.groupBy("pax", "ref", "trip_no").agg(F.count("*").alias("n"), F.max("seq").alias("m"),
                                                        F.min("seq").alias("lo"))
    assert per_trip.where("n != m or lo != 1").count() == 0
    per_key = out.groupBy("pax", "ref").agg(F.count_distinct("trip_no").alias("d"), F.max("trip_no").alias("m"))
    assert per_key.where("d != m").count() == 0


@pytest.mark.parametrize("profile", [STRICT, AGENCY_PROFILE], ids=lambda p: p.name)
def test_keyed_trips_equal_single_window_numbering(spark, profile):
    name = "bookings" if profile is STRICT else "agency_bookings"
    src = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    legs = keyed.dedupe_legs(keyed.clean_legs(src, profile), profile)
    order = ["slot", "departure"] if profile is STRICT else ["departure", "slot"]
    breaks = backward_or_gap(36) if profile is STRICT else forward_gap(36)
    numbered = number_trips_per_key(legs, list(profile.layout.key), order, "departure", breaks, ("destination",))
    assert spark_bag(keyed.keyed_trips(src, profile)) == spark_bag(keyed.trips_from_numbered(numbered, profile))


def test_missing_header_column_stops_the_job(spark):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/bookings.parquet")
    with pytest.raises(MissingHeaderColumn):
        keyed.keyed_trips(src.drop("PaxName"), STRICT)
    assert keyed.keyed_trips(src.drop("FlightNumber7", "DepartureDateLocal7", "Airport8"), STRICT).count() > 0


def test_legs_are_shuffled_once_and_numbered_where_they_are(spark, capsys):
    rows = [booking_row([("TK1", "2021-03-31 10:00:00"), ("TK2", "2021-04-01 09:00:00")])]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed.keyed_trips(bookings(spark, rows), STRICT).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    plan = capsys.readouterr().out
    # The count that tells crowded keys, and all legs of the others.  Of crowded keys all legs,
    # their summary there and back, and the legs of each trip.
    assert (plan.count("- Exchange "), plan.count("ReusedExchange ")) == (1 + 1 + 4, 2)


def test_a_trip_may_cross_a_period(spark):
    rows = [booking_row([("TK1", "2021-03-31 10:00:00"), ("TK2", "2021-04-01 09:00:00")], pax=None),
            booking_row([("TK1", "2021-03-31 10:00:00"), ("TK3", "2021-06-30 09:00:00")], pax=None)]
    found = keyed.numbered_legs(bookings(spark, rows), STRICT).orderBy("slot", "departure").collect()
    assert [(r.flight, r.trip_no, r.seq) for r in found] == [("TK1", 1, 1), ("TK2", 1, 2), ("TK3", 2, 1)]
