"""The write side of the trip jobs.

Every job reads its source by name, computes the whole result as one plan
over the whole input (no batches, so a passenger's rows are never split
across runs) and writes it through Spark's committers.  Reports carry the
row counts the jobs print.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.layout import AGENCY, BOOKING_EXPORT, BOOKINGS, Layout
from tripfold.operators.reshape import split_connections
from tripfold.plans.deliveries import changed_trips
from tripfold.plans.keyed import keyed_trips
from tripfold.plans.quality import rejected_legs_strict
from tripfold.plans.travel import travel_master
from tripfold.profiles import AGENCY_PROFILE, STRICT, STRICT_FIRST, KeyedProfile
from tripfold.sources.catalog import (
    WriteReport,
    append_rows,
    create_table_as,
    path_exists,
    put_in_place,
    restore_table,
    stage_table,
    swap_in_table,
    write_parquet,
    write_trip_table,
)
from tripfold.sources.csv_folder import read_booking_folder
from tripfold.sources.excel import read_excel_folder
from tripfold.sources.uploads import parse_upload_lines, validate_upload_lines


def run_trips_strict(spark: SparkSession, source_table: str, target: str) -> WriteReport:
    """Flagship job: replace ``target`` with a typed empty table, then write all
    strict trips of ``source_table`` at once; report source/added/final rows."""
    source = spark.table(source_table)
    return write_trip_table(spark, keyed_trips(source, STRICT), target, source)


def run_keyed_job(spark: SparkSession, profile: KeyedProfile, source_table: str, target: str,
                  layout: Layout | None = None) -> WriteReport:
    source = spark.table(source_table)
    return write_trip_table(spark, keyed_trips(source, profile, layout), target, source)


def run_scoped_job(spark: SparkSession, build: Callable[[DataFrame], DataFrame], source_table: str,
                   target: str) -> WriteReport:
    """Replace ``target`` with the trips that ``build`` makes of ``source_table``:
    ``row_days_trips``, ``row_elapsed_trips`` or ``booking_days_trips``."""
    source = spark.table(source_table)
    return write_trip_table(spark, build(source), target, source)


def run_trips_strict_restartable(spark: SparkSession, source_table: str, target: str) -> WriteReport:
    """Strict job for reruns: the result is built completely beside the target
    and swapped in only when whole, so a stopped run leaves either the old
    table or nothing, never a partial table; running again converges."""
    source = spark.table(source_table)
    report = swap_in_table(spark, keyed_trips(source, STRICT), target)
    return WriteReport(target, source.count(), report.added_rows, report.final_rows)


@dataclass(frozen=True)
class ParquetJobReport:
    status: str
    source_rows: int
    output_rows: int


def run_trips_strict_first(spark: SparkSession, source_path: str, out_path: str) -> ParquetJobReport:
    """Parquet to Parquet: a missing source is reported and nothing is written;
    the output is zstd Parquet and keeps its typed schema when empty."""
    if not path_exists(spark, source_path):
        return ParquetJobReport("missing_source", 0, 0)
    source = spark.read.parquet(source_path)
    written = write_parquet(keyed_trips(source, STRICT_FIRST, layout=BOOKING_EXPORT), out_path)
    return ParquetJobReport("written", source.count(), written)


def purge_letter_only_rows(df: DataFrame, layout: Layout = AGENCY) -> DataFrame:
    from tripfold.functions.flights import is_letter_only

    return df.where(~is_letter_only(layout.flight(1)))


@dataclass(frozen=True)
class PurgeReport:
    source_rows: int
    kept_rows: int

    @property
    def removed_rows(self) -> int:
        return self.source_rows - self.kept_rows


def purge_source(spark: SparkSession, source_table: str, purged_table: str) -> PurgeReport:
    """Write the source without letter-only first flights to a new table
    (never over itself) and report how many rows were removed."""
    if purged_table.lower() == source_table.lower():
        raise ValueError("the purged source must be written to a new table")
    source = spark.table(source_table)
    kept = create_table_as(purge_letter_only_rows(source), purged_table)
    return PurgeReport(source.count(), kept)


def run_agency_split(spark: SparkSession, source_table: str, trips_table: str, final_table: str,
                     all_legs: bool = False) -> tuple[WriteReport, int]:
    """Build the agency trip table first, then write the connection split of
    that table as the final master table."""
    trips_report = run_keyed_job(spark, AGENCY_PROFILE, source_table, trips_table)
    final = create_table_as(split_connections(spark.table(trips_table), AGENCY, all_legs),
                            final_table)
    return trips_report, final


def quarantine_rejected(spark: SparkSession, source_table: str, quarantine_table: str) -> int:
    """Write every slot the strict job drops, with its reason, beside the trips."""
    return create_table_as(rejected_legs_strict(spark.table(source_table)), quarantine_table)


# Source union and upsert ---------------------------------------------------

def export_as_bookings(export: DataFrame) -> DataFrame:
    """A short typed export as 28 text columns: absent slots NULL, timestamps
    as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is non-zero."""
    cols = []
    for c in BOOKINGS.columns:
        if c not in export.columns:
            cols.append(F.lit(None).cast("string").alias(c))
        elif c in BOOKINGS.departures and export.schema[c].dataType.simpleString() != "string":
            cols.append(F.col(c).cast("timestamp_ntz").cast("string").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return export.select(*cols)


def booking_source_union(bookings: DataFrame, export: DataFrame) -> DataFrame:
    """Both sources stacked by column name, tagged with their table."""
    a = bookings.select(*BOOKINGS.columns).withColumn("source", F.lit("bookings"))
    b = export_as_bookings(export).withColumn("source", F.lit("booking_export"))
    return a.unionByName(b)


def _key(layout: Layout):
    return F.struct(*[F.col(k) for k in layout.key]).alias("_k")


def upsert_keyed_trips(trips: DataFrame, source: DataFrame, delivery: DataFrame,
                       profile: KeyedProfile = STRICT) -> DataFrame:
    """Trips after merging ``delivery`` rows: every key the delivery touches is
    recomputed from its rows in both sources and replaces that key's trips;
    other keys keep theirs.  Keys compare as is (NULL matches NULL)."""
    layout = profile.layout
    rows = source.select(*layout.columns).unionByName(delivery.select(*layout.columns))
    return recomputed_trips(trips, rows, delivery, profile)


def recomputed_trips(trips: DataFrame, rows: DataFrame, changed: DataFrame, profile: KeyedProfile = STRICT) -> DataFrame:
    """``trips`` with those of every key that ``changed`` names computed anew from
    ``rows``; a key without rows loses its trips."""
    layout = profile.layout
    touched = changed.select(_key(layout)).distinct()
    affected = rows.join(touched, F.struct(*[rows[k] for k in layout.key]) == touched["_k"], "left_semi")
    fresh = keyed_trips(affected, profile)
    kept = trips.join(touched, F.struct(*[trips[k] for k in layout.key]) == touched["_k"], "left_anti")
    return kept.unionByName(fresh)


@dataclass(frozen=True)
class UpsertReport:
    keys_replaced: int
    rows_written: int


def run_upsert(spark: SparkSession, trips_table: str, source_table: str, delivery: DataFrame,
               changes_table: str | None = None, delivery_date: date | None = None) -> UpsertReport:
    """Merge ``delivery`` into ``trips_table`` by passenger key and add its rows
    to ``source_table``.  The new trip table is built beside the old one and
    swapped in.  Rows that the source already holds are not added again, so a
    repeated or restarted delivery changes neither table.

    ``changes_table`` gets the trips that the merge removes and adds under
    ``delivery_date``, before the swap: a run that stops writes them again, and
    one that repeats a whole merge has none and leaves the table alone."""
    restore_table(spark, trips_table)
    merged = upsert_keyed_trips(spark.table(trips_table), spark.table(source_table), delivery)
    keys = delivery.select(_key(BOOKINGS)).distinct().count()
    staged, written = stage_table(merged, trips_table)
    if changes_table:
        _write_changes(spark, changed_trips(spark.table(trips_table), spark.table(staged)), changes_table, delivery_date)
    put_in_place(spark, staged, trips_table)
    rows, touched = delivery.select(*BOOKINGS.columns), delivery.select(_key(BOOKINGS)).distinct()
    source = spark.table(source_table).select(*BOOKINGS.columns)
    known = source.join(touched, F.struct(*[source[k] for k in BOOKINGS.key]) == touched["_k"], "left_semi")
    append_rows(rows.exceptAll(known), source_table)
    return UpsertReport(keys, written)


def _write_changes(spark: SparkSession, changes: DataFrame, table: str, delivery_date: date) -> None:
    dated = changes.withColumn("delivery_date", F.lit(delivery_date))
    if not spark.catalog.tableExists(table):
        dated.limit(0).write.partitionBy("delivery_date").saveAsTable(table)
    if not changes.isEmpty():
        spark.sql(f"INSERT OVERWRITE {table} PARTITION (delivery_date = DATE'{delivery_date}') SELECT * FROM {{changes}}", changes=changes)


def withdraw_delivery(spark: SparkSession, trips_table: str, source_table: str, deliveries_table: str,
                      delivery_date: date) -> int:
    """Take one delivery back out of the trip table that all deliveries were
    merged into, and out of the stored deliveries; returns the rows withdrawn.

    Only passenger keys of the delivery are recomputed, from what is left of
    them in ``source_table`` (which holds no delivered rows) and other deliveries.
    The trip table changes first, so a stopped run can be repeated; a date
    without rows changes nothing."""
    restore_table(spark, trips_table)
    restore_table(spark, deliveries_table)
    stored = spark.table(deliveries_table)
    withdrawn = stored.where(F.col("delivery_date") == delivery_date)
    count = withdrawn.count()
    if count:
        swap_in_table(spark, trips_without(spark.table(trips_table), spark.table(source_table), stored, delivery_date), trips_table)
        swap_in_table(spark, stored.where(~F.col("delivery_date").eqNullSafe(F.lit(delivery_date))), deliveries_table)
    return count


def trips_without(trips: DataFrame, source: DataFrame, deliveries: DataFrame, delivery_date: date) -> DataFrame:
    """Trips of ``source`` and all ``deliveries`` after one delivery is withdrawn."""
    gone = F.col("delivery_date").eqNullSafe(F.lit(delivery_date))
    left = source.select(*BOOKINGS.columns).unionByName(deliveries.where(~gone).select(*BOOKINGS.columns))
    return recomputed_trips(trips, left, deliveries.where(gone))


def merge_deliveries(spark: SparkSession, trips_table: str, source_table: str, changes_table: str,
                     deliveries: DataFrame) -> dict[date, UpsertReport]:
    """Merge every delivery in date order; only the dates reach the driver."""
    dates = sorted(r[0] for r in deliveries.select("delivery_date").distinct().collect())
    return {day: run_upsert(spark, trips_table, source_table, deliveries.where(F.col("delivery_date") == day).drop("delivery_date"),
                            changes_table, day) for day in dates}


def run_travel_master(spark: SparkSession, source_tables: dict[str, str], target: str) -> int:
    """Replace ``target`` with the travel of all sources; ``source_tables`` gives
    the table of each source in :data:`tripfold.plans.travel.SOURCES`."""
    return create_table_as(travel_master({source: spark.table(table) for source, table in source_tables.items()}), target)


# Folders to tables ---------------------------------------------------------

def load_workbooks(spark: SparkSession, folder: str, table: str, columns: list[str] | None = None) -> int:
    """Replace ``table`` with the first sheets of all workbooks of ``folder``; returns its rows."""
    return create_table_as(read_excel_folder(spark, folder, columns), table)


def run_agency_workbooks(spark: SparkSession, folder: str, source_table: str, trips_table: str,
                         final_table: str) -> tuple[int, WriteReport, int]:
    """Workbooks to the agency source table, then its trips, then the final
    table of split connections; returns the rows of each step."""
    loaded = load_workbooks(spark, folder, source_table, AGENCY.columns)
    return loaded, *run_agency_split(spark, source_table, trips_table, final_table)


def run_uploads(spark: SparkSession, folder: str, source_table: str, trips_table: str) -> WriteReport:
    """All CSV uploads of ``folder`` into one source table, as written, then the
    strict trips of it in place of ``trips_table``."""
    create_table_as(read_booking_folder(spark, folder), source_table)
    return run_trips_strict_restartable(spark, source_table, trips_table)


@dataclass(frozen=True)
class UploadReport:
    loaded_rows: int
    quarantined_lines: int


def load_upload_lines(lines: DataFrame, source_table: str, quarantine_table: str) -> UploadReport:
    """Well-formed lines to the source table; the others, with what is wrong, to quarantine."""
    bad = create_table_as(validate_upload_lines(lines), quarantine_table)
    return UploadReport(create_table_as(parse_upload_lines(lines), source_table), bad)
