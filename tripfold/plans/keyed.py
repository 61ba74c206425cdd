"""Keyed trip jobs: strict, strict_first, forward_gap and agency.

Plan shape (one scan of the source):

    scan -> inline slots -> filter/clean (map side)
         -> deal legs by key                        [the only shuffle of ordinary keys]
         -> keep-first per (key, departure), trip numbering  [see operators.segment]
         -> one wide row per trip

Keys with more legs than one task should sort are told by a count beforehand.
Their legs are dealt by key and quarter, and every later shuffle of them is keyed by
something finer than the passenger key, or holds summaries only, so a key that
holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.departures import parse_departure
from tripfold.functions.flights import (
    ends_000,
    is_letter_only,
    is_zero_placeholder,
    normalize_flight,
    normalize_spaced_flight,
)
from tripfold.layout import BOOKINGS, Layout, require_header
from tripfold.operators.dedupe import first_per_group
from tripfold.operators.reshape import departure_type, pivot_trips
from tripfold.operators.segment import (
    backward_or_gap,
    forward_gap,
    number_parts,
)
from tripfold.profiles import KeyedProfile

LEG_COLUMNS = ["slot", "flight", "departure", "origin", "destination"]


def clean_flight(profile: KeyedProfile, raw):
    if profile.flight_rule == "normalize":
        return normalize_flight(raw)
    if profile.flight_rule == "spaced":
        return normalize_spaced_flight(raw)
    raise ValueError(f"unknown flight rule {profile.flight_rule!r}")


def is_placeholder(profile: KeyedProfile, cleaned):
    if profile.placeholder == "ends_000":
        return ends_000(cleaned)
    if profile.placeholder == "zero":
        return is_zero_placeholder(cleaned)
    if profile.placeholder == "letter_only":
        return is_letter_only(cleaned)
    raise ValueError(f"unknown placeholder rule {profile.placeholder!r}")


def clean_legs(df: DataFrame, profile: KeyedProfile, layout: Layout | None = None,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Legs that survive the profile's flight and departure rules, repeats kept.

    Columns: header, slot, cleaned flight, departure (timestamp_ntz), origin,
    destination.  ``layout`` defaults to the profile's (pass a shorter one for
    a short export); ``extra`` source columns are carried along.  Slots that
    the source lacks are empty; a missing header column stops the job.

    Each slot is cleaned as a column of the wide row, before the slots become
    rows: the regex and the parse then run once per slot in generated code,
    and the filters apply to generated columns (Catalyst cannot push them below
    the generator and repeat the expressions).  A flight that is NULL or only
    spaces cleans to NULL or ''.
    """
    layout = layout or profile.layout
    require_header(df, layout)
    dep_type = departure_type(df, layout)

    def maybe(name: str, dtype: str = "string"):
        return F.col(name) if name in df.columns else F.lit(None).cast(dtype)

    numbers = range(1, layout.slots + 1)
    # Without an alias for columns that keep their name, equal shuffles of a plan stay equal and are reused.
    header = [F.col(c) if c in df.columns else maybe(c).alias(c) for c in (*layout.header, *extra)]
    cleaned = df.select(
        *header,
        *[clean_flight(profile, maybe(layout.flight(i))).alias(f"_flight{i}") for i in numbers],
        *[parse_departure(maybe(layout.departure(i), dep_type.simpleString()), dep_type,
                          profile.years).alias(f"_departure{i}") for i in numbers],
        *[maybe(layout.airport(i)).alias(f"_airport{i}") for i in range(1, layout.slots + 2)])
    slots = [F.struct(F.lit(i).alias("slot"), F.col(f"_flight{i}").alias("flight"),
                      F.col(f"_departure{i}").alias("departure"), F.col(f"_airport{i}").alias("origin"),
                      F.col(f"_airport{i + 1}").alias("destination")) for i in numbers]
    legs = cleaned.select(*layout.header, *extra, F.inline(F.array(*slots)))
    return legs.where((F.col("flight") != "") & F.col("departure").isNotNull()
                      & ~is_placeholder(profile, F.col("flight")))


def dedupe_legs(legs: DataFrame, profile: KeyedProfile) -> DataFrame:
    """One leg per (key, departure): lowest slot, then flight, origin,
    destination and the other header values, NULLs first."""
    return first_per_group(legs, [*profile.layout.key, "departure"], _first_by(profile))


def _first_by(profile: KeyedProfile) -> list[str]:
    return ["slot", "flight", "origin", "destination", *profile.layout.non_key_header]


def _order(profile: KeyedProfile):
    period = F.trunc("departure", "quarter")
    if profile.order == "slot":
        return ["slot", "departure"], [F.col("slot"), period]
    if profile.order == "time":
        return ["departure", "slot"], [period]
    raise ValueError(f"unknown order {profile.order!r}")


def _breaks(profile: KeyedProfile):
    if profile.backward_breaks:
        return backward_or_gap(profile.gap_hours)
    return forward_gap(profile.gap_hours)


def _numbered_parts(legs: DataFrame, profile: KeyedProfile, carry: tuple[str, ...]) -> list[DataFrame]:
    order, buckets = _order(profile)
    return number_parts(legs, list(profile.layout.key), order, "departure", buckets,
                        _breaks(profile), carry, _first_by(profile))


def number_legs(legs: DataFrame, profile: KeyedProfile,
                carry: tuple[str, ...] = ("destination",)) -> DataFrame:
    """One leg per (key, departure), as :func:`dedupe_legs` keeps it, with ``trip_no``,
    ``seq`` and ``prev_departure`` / ``prev_<carry>``."""
    few, many = _numbered_parts(legs, profile, carry)
    return few.unionAll(many)


def numbered_legs(df: DataFrame, profile: KeyedProfile, layout: Layout | None = None,
                  carry: tuple[str, ...] = ("destination",)) -> DataFrame:
    """Every kept leg with trip number and position (nothing lost to the cap),
    plus the previous leg's departure and destination in the job's order."""
    return number_legs(clean_legs(df, profile, layout), profile, carry)


def numbered_legs_report(df: DataFrame, profile: KeyedProfile, layout: Layout | None = None) -> DataFrame:
    """Public long form: key, leg, the kept leg's own header values, trip_no, seq."""
    lay = profile.layout
    header = [c for c in lay.non_key_header if c != profile.ticket_column]
    return numbered_legs(df, profile, layout).select(
        *lay.key, *header, *LEG_COLUMNS, "trip_no", "seq")


def trips_from_numbered(numbered: DataFrame, profile: KeyedProfile,
                        out_layout: Layout | None = None) -> DataFrame:
    """One wide row per (key, trip_no)."""
    layout = out_layout or profile.layout
    header = [c for c in layout.non_key_header
              if profile.keep_ticket or c != profile.ticket_column]
    nulls = () if profile.keep_ticket else (profile.ticket_column,)
    return pivot_trips(numbered, layout, [*layout.key, "trip_no"], header, profile.header_rule,
                       layout.slots, "timestamp_ntz", null_columns=tuple(c for c in nulls if c))


def keyed_trips(df: DataFrame, profile: KeyedProfile, layout: Layout | None = None) -> DataFrame:
    """The keyed trip job: wide booking rows -> one row per trip per passenger.

    ``layout`` is the source's layout (e.g. the 5-slot export); the output
    always uses the profile's full layout.
    """
    out = BOOKINGS if profile.layout.name == "bookings" else profile.layout
    # Each part becomes trips on its own, so that legs dealt by key need not move again.
    few, many = (trips_from_numbered(part, profile, out)
                 for part in _numbered_parts(clean_legs(df, profile, layout), profile, carry=()))
    return few.unionAll(many)
