"""Entry points: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the source tables as ``<name>.parquet``
(``bookings``, ``booking_export``, ``booking_deliveries``, ``agency_bookings``,
``upload_lines``).  Every function reads whole tables and returns a DataFrame,
which is lazy unless the query's own task is to write a table or files.  The
write steps of the jobs (replace the target, write, report counts) live in
:mod:`tripfold.plans.jobs`.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.layout import AGENCY, BOOKING_EXPORT, BOOKINGS
from tripfold.operators.reshape import connection_flag, split_connections, unpivot_slots
from tripfold.plans import  quality, reports
from tripfold.plans.keyed import clean_legs, dedupe_legs, keyed_trips, numbered_legs, numbered_legs_report
from tripfold.profiles import AGENCY_PROFILE, FORWARD_GAP, STRICT, STRICT_FIRST
from tripfold.sources.catalog import register_source, source_path
from tripfold.plans.jobs import booking_source_union as _union, export_as_bookings, purge_letter_only_rows, run_travel_master, trips_without, upsert_keyed_trips


def _bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_source(spark, data_dir, "bookings")


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_source(spark, data_dir, "booking_export")


def _agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_source(spark, data_dir, "agency_bookings")


def _strict_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_legs(_bookings(spark, data_dir), STRICT)


# Trip jobs -----------------------------------------------------------------

def trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: one row per trip per passenger key, strict rules."""
    return keyed_trips(_bookings(spark, data_dir), STRICT)


def trips_strict_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict rules on the typed 5-slot export, header from each trip's first leg."""
    return keyed_trips(_export(spark, data_dir), STRICT_FIRST, layout=BOOKING_EXPORT)


def trips_forward_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_trips(_bookings(spark, data_dir), FORWARD_GAP)


def trips_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_trips(_agency(spark, data_dir), AGENCY_PROFILE)


def trips_agency_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_connections(trips_agency(spark, data_dir), AGENCY, all_legs=False)


def connection_split_all_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_connections(trips_agency(spark, data_dir), AGENCY, all_legs=True)


def connection_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = trips_agency(spark, data_dir)
    return trips.select("*", connection_flag(trips, AGENCY).alias("has_connection"))


def trips_agency_purged(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_trips(purge_letter_only_rows(_agency(spark, data_dir)), AGENCY_PROFILE)


# Legs ----------------------------------------------------------------------


def slot_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per slot of every row, empty slots included."""
    slots = unpivot_slots(_bookings(spark, data_dir), BOOKINGS)
    return slots.select(*BOOKINGS.header, "slot", "flight", "departure_text",
                        F.col("origin").alias("airport"))


def clean_legs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_legs(_bookings(spark, data_dir), STRICT)


def numbered_legs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_legs_report(_bookings(spark, data_dir), STRICT)


def numbered_legs_forward_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_legs_report(_bookings(spark, data_dir), FORWARD_GAP)


def numbered_legs_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_legs_report(_agency(spark, data_dir), AGENCY_PROFILE)


def rejected_legs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejected_legs_strict(spark.read.parquet(source_path(data_dir, "bookings")))


def trip_table_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the strict job rejects per slot and reason, next to the legs that it keeps."""
    bookings = _bookings(spark, data_dir)
    return quality.quarantine_counts(rejected_legs_strict(spark, data_dir), dedupe_legs(clean_legs(bookings, STRICT), STRICT))


# Reports over the strict long form ----------------------------------------

def passenger_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passenger_trip_summary(_strict_legs(spark, data_dir))


def leg_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.leg_gap_distribution(_strict_legs(spark, data_dir))


def route_leg_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_leg_counts(_strict_legs(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_month(_strict_legs(spark, data_dir))


def carrier_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_month_volume(_strict_legs(spark, data_dir))


def approx_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_passengers(_strict_legs(spark, data_dir))


def client_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_trip_volume(trips_strict(spark, data_dir), BOOKINGS.flights)


def trip_duration_by_journey_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_duration_by_journey_type(_strict_legs(spark, data_dir))


def connection_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.connection_time_by_airport(_strict_legs(spark, data_dir))


def approx_connection_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_connection_quantiles(_strict_legs(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavy_routes(_strict_legs(spark, data_dir))


def legs_past_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.legs_past_cap(_strict_legs(spark, data_dir))


def broken_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.broken_chains(_strict_legs(spark, data_dir))


def backward_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.backward_steps(_strict_legs(spark, data_dir))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.header_conflicts(_strict_legs(spark, data_dir))


def origin_destination_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.origin_destination_trips(_strict_legs(spark, data_dir))


def return_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.return_trip_pairs(_strict_legs(spark, data_dir))


def top_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_travellers(_strict_legs(spark, data_dir))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overlapping_trips(_strict_legs(spark, data_dir))


# Source profiles -----------------------------------------------------------

def repeated_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_source_rows(_bookings(spark, data_dir), BOOKINGS.columns)


def pax_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pax_name_variants(_bookings(spark, data_dir))


def ticket_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ticket_reuse(_bookings(spark, data_dir))


def flight_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flight_token_profile(spark, [(_bookings(spark, data_dir), BOOKINGS),
                                                (_agency(spark, data_dir), AGENCY)])


def departure_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.departure_parse_profile([(_bookings(spark, data_dir), BOOKINGS),
                                            (_agency(spark, data_dir), AGENCY)])


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_summary([
        (_bookings(spark, data_dir), BOOKINGS, "bookings"),
        (_export(spark, data_dir), BOOKING_EXPORT, "booking_export"),
        (_agency(spark, data_dir), AGENCY, "agency_bookings")])


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_schema_check(spark, [
        ("bookings", _bookings(spark, data_dir), BOOKINGS, ()),
        ("booking_export", _export(spark, data_dir), BOOKINGS, ()),
        ("agency_bookings", _agency(spark, data_dir), AGENCY, ("source_file",))])


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    agency = _agency(spark, data_dir)
    legs = clean_legs(agency, AGENCY_PROFILE, extra=("source_file",))
    return quality.upload_file_report(agency, legs)


# Comparisons across jobs ---------------------------------------------------


def _flights_of(job: str) -> list[str]:
    return AGENCY.flights if job == "trips_agency" else BOOKINGS.flights


# Networks and models -------------------------------------------------------


# Source union and merge ----------------------------------------------------

def booking_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union(_bookings(spark, data_dir), _export(spark, data_dir))


def trips_strict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict trip table over bookings with the export merged in by key."""
    bookings = _bookings(spark, data_dir)
    delivery = export_as_bookings(_export(spark, data_dir))
    return upsert_keyed_trips(keyed_trips(bookings, STRICT), bookings, delivery)


def trips_delivery_withdrawn(spark: SparkSession, data_dir: str, delivery_date: date = date(2027, 1, 11)) -> DataFrame:
    """The strict trips of bookings and all deliveries, after one delivery is taken back."""
    bookings, delivered = _bookings(spark, data_dir), register_source(spark, data_dir, "booking_deliveries")
    trips = keyed_trips(bookings.select(*BOOKINGS.columns).unionByName(delivered.select(*BOOKINGS.columns)), STRICT)
    return trips_without(trips, bookings, delivered, delivery_date)
