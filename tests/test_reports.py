"""Every report over numbered legs against a plain loop over the same legs."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pytest

from tables import bag, data_dir, spark_bag
from tripfold.plans import reports
from tripfold.plans.keyed import numbered_legs
from tripfold.profiles import STRICT


@pytest.fixture(scope="module")
def legs(spark):
    table = numbered_legs(spark.read.parquet(f"{data_dir('odd')}/bookings.parquet").limit(4000), STRICT).persist()
    yield table
    table.unpersist()


@pytest.fixture(scope="module")
def rows(legs):
    """All legs in trip order."""
    return sorted(legs.collect(), key=lambda r: (r.PaxName or "", r.BookingRef or "", r.trip_no, r.seq))


@pytest.fixture(scope="module")
def trips(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.PaxName, row.BookingRef, row.trip_no].append(row)
    return found


def clean(airport):
    return (airport or "").strip(" ").upper() or None


def minutes(a, b):
    return int((b - a) / timedelta(minutes=1))


def flown(rows):
    return [(clean(r.origin), clean(r.destination), r) for r in rows if clean(r.origin) and clean(r.destination)]


def test_passenger_trip_summary(legs, rows):
    of = defaultdict(list)
    for r in rows:
        of[r.PaxName, r.BookingRef].append(r)
    assert spark_bag(reports.passenger_trip_summary(legs)) == bag(
        (*key, max(r.trip_no for r in own), len(own), min(r.departure for r in own), max(r.departure for r in own),
         len({a for r in own for a in (r.origin, r.destination)} - {None})) for key, own in of.items())


def test_gap_distribution_and_backward_steps(legs, rows):
    of, gaps, keys, back = defaultdict(list), Counter(), defaultdict(set), Counter()
    for r in rows:
        of[r.PaxName, r.BookingRef].append(r)
    for key, own in of.items():
        own.sort(key=lambda r: (r.slot, r.departure))
        for a, b in zip(own, own[1:]):
            hours = (b.departure - a.departure) / timedelta(hours=1)
            bucket = ("backward" if hours < 0 else "zero" if hours == 0 else next(
                (name for upper, name in ((6, "0-6h"), (24, "6-24h"), (36, "24-36h"), (48, "36-48h"), (168, "48h-7d"))
                 if hours <= upper), "over_7d"))
            gaps[bucket] += 1
            keys[bucket].add(key)
            if hours < 0:
                back[(*key, b.slot, b.departure, a.departure, minutes(b.departure, a.departure))] += 1
    assert spark_bag(reports.leg_gap_distribution(legs)) == bag((b, n, len(keys[b])) for b, n in gaps.items())
    assert spark_bag(reports.backward_steps(legs)) == back


def test_routes(legs, rows):
    of, months = defaultdict(list), Counter()
    for o, d, r in flown(rows):
        of[o, d].append(r)
        months[f"{r.departure:%Y-%m}", o, d] += 1
    assert spark_bag(reports.route_leg_counts(legs)) == bag(
        (*route, len(own), len({(r.PaxName, r.BookingRef) for r in own}), min(r.departure for r in own),
         max(r.departure for r in own)) for route, own in of.items())
    top = defaultdict(list)
    for (month, o, d), n in sorted(months.items(), key=lambda item: (item[0][0], -item[1], item[0])):
        top[month].append((month, len(top[month]) + 1, o, d, n))
    assert spark_bag(reports.top_routes_by_month(legs)) == bag(row for own in top.values() for row in own[:10])


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_routes(legs, rows, share):
    exact = Counter((o, d) for o, d, _ in flown(rows))
    expected = {route: n for route, n in exact.items() if n >= share * exact.total()}
    assert {(r.origin, r.destination): r.legs_approx for r in reports.heavy_routes(legs, share).collect()} == expected
    assert expected or share == 0.01


def test_carrier_month_volume(legs, rows):
    counts, keys = Counter(), defaultdict(set)
    for r in rows:
        letters = len(r.flight) - len(r.flight.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        named = letters in (2, 3) and r.flight[letters:].isascii() and r.flight[letters:].isdigit()
        group = r.flight[:letters] if named else r.flight[:2], f"{r.departure:%Y-%m}"
        counts[group] += 1
        keys[group].add((r.PaxName, r.BookingRef))
    assert spark_bag(reports.carrier_month_volume(legs)) == bag((*g, n, len(keys[g])) for g, n in counts.items())


def test_connections(legs, rows, trips):
    waits = defaultdict(list)
    for own in trips.values():
        for a, b in zip(own, own[1:]):
            if a.destination is not None and b.origin is not None and (clean(a.destination) or "") == (clean(b.origin) or ""):
                waits[clean(b.origin) or ""].append(minutes(a.departure, b.departure))
    exact = {airport: sorted(own) for airport, own in waits.items()}
    assert spark_bag(reports.connection_time_by_airport(legs)) == bag(
        (airport, len(own), own[0], own[(len(own) - 1) // 2], own[-1]) for airport, own in exact.items())
    for row in reports.approx_connection_quantiles(legs).collect():
        own = exact[row.airport]
        assert row.connections == len(own)
        assert row.p50_minutes in own and row.p90_minutes in own and row.p50_minutes <= row.p90_minutes


def test_trip_reports(legs, trips):
    ends, lasting, long, broken, conflicts, pairs = Counter(), defaultdict(list), Counter(), Counter(), Counter(), Counter()
    for (name, ref, number), own in trips.items():
        o, d = clean(own[0].origin), clean(own[-1].destination)
        ends[o, d] += 1
        times = [r.departure for r in own]
        kind = next((r.JourneyType for r in own if r.JourneyType is not None), None)
        lasting[kind].append((minutes(min(times), max(times)), len(own)))
        if len(own) > 7:
            long[name, ref, times[0], len(own), len(own) - 7] += 1
        for a, b in zip(own, own[1:]):
            if a.destination != b.origin:
                broken[name, ref, b.departure, b.seq, a.destination, b.origin] += 1
        for column in ("ClientCode", "Airline", "JourneyType"):
            values = sorted({r[column] for r in own} - {None})
            if len(values) > 1:
                conflicts[name, ref, times[0], column, tuple(values), len(own)] += 1
        after = trips.get((name, ref, number + 1))
        if after and o and d and (clean(after[0].origin), clean(after[-1].destination)) == (d, o):
            pairs[name, ref, times[0], after[0].departure, o, d, (after[0].departure.date() - times[0].date()).days] += 1
    assert spark_bag(reports.origin_destination_trips(legs)) == bag((o, d, n, n * (o == d and o is not None)) for (o, d), n in ends.items())
    assert spark_bag(reports.trip_duration_by_journey_type(legs)) == bag(
        (kind, len(own), min(own)[0], max(own)[0], fmean(m for m, _ in own), fmean(n for _, n in own)) for kind, own in lasting.items())
    assert spark_bag(reports.legs_past_cap(legs)) == long
    assert spark_bag(reports.broken_chains(legs)) == broken
    assert spark_bag(reports.header_conflicts(legs)) == conflicts
    assert spark_bag(reports.return_trip_pairs(legs)) == pairs


def test_top_travellers(legs, rows):
    counts, numbers = Counter(), defaultdict(set)
    for r in rows:
        counts[r.BookingRef, r.PaxName] += 1
        numbers[r.BookingRef, r.PaxName].add(r.trip_no)
    order = sorted(counts, key=lambda k: (-counts[k], *((v is not None, v or "") for v in k)))[:20]
    assert spark_bag(reports.top_travellers(legs)) == bag(
        (i, pax, ref, counts[ref, pax], len(numbers[ref, pax])) for i, (ref, pax) in enumerate(order, start=1))


def test_overlapping_trips(legs, trips):
    spans = defaultdict(list)
    for (name, ref, number), own in trips.items():
        if name and name.strip(" "):
            spans[name.strip(" ").upper()].append((own[0].departure, own[-1].departure, name, ref, number))
    expected = Counter()
    for own in spans.values():
        for one in own:
            met = [two for two in own if two is not one and two[0] <= one[1] and two[1] >= one[0]]
            if met:
                expected[(*one[2:], *one[:2], len(met), sum(two[3] != one[3] for two in met))] += 1
    assert expected and spark_bag(reports.overlapping_trips(legs)) == expected
    assert spark_bag(reports.overlapping_trips(legs, crowded=20)) == expected
