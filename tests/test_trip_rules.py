"""Trip numbering against a plain loop over each passenger's legs."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from tables import data_dir
from tripfold.plans import queries


def ordered(value):
    return (value is not None, value if value is not None else "")


def loop_over_legs(legs):
    """(passenger, booking, departure) to (trip, place in the trip)."""
    by_key = defaultdict(dict)
    for leg in legs:
        kept = by_key[leg.PaxName, leg.BookingRef]
        rank = (leg.slot, *map(ordered, (leg.flight, leg.origin, leg.destination)))
        if leg.departure not in kept or rank < kept[leg.departure]:
            kept[leg.departure] = rank
    placed = {}
    for key, kept in by_key.items():
        trip, place, before = 0, 0, None
        for slot, departure in sorted((rank[0], departure) for departure, rank in kept.items()):
            if before is not None and timedelta(0) <= departure - before <= timedelta(hours=36):
                place += 1
            else:
                trip, place = trip + 1, 1
            placed[(*key, departure)] = (trip, place)
            before = departure
    return placed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strict_trips_follow_the_gap_rule(spark, scale):
    folder = data_dir(scale)
    expected = loop_over_legs(queries.clean_legs_strict(spark, folder).collect())
    found = queries.numbered_legs_strict(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.PaxName, r.BookingRef, r.departure): (r.trip_no, r.seq) for r in found} == expected


def test_passenger_estimates_stay_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {(r.carrier, r.month): r.passengers for r in queries.carrier_month_volume(spark, folder).collect()}
    found = {(r.carrier, r.month): r.passengers_approx for r in queries.approx_distinct_passengers(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
