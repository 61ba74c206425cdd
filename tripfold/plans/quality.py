"""Data-quality views of the sources: token and date profiles, per-slot rule
counts, rejected legs, repeated rows, name variants and shared tickets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripfold.functions.columns import is_filled
from tripfold.functions.departures import parse_departure, within_years
from tripfold.functions.flights import (
    ends_000,
    is_letter_only,
    normalize_flight,
)
from tripfold.functions.sql import register_sql_functions
from tripfold.layout import AGENCY, BOOKINGS, Layout
from tripfold.operators.reshape import departure_type, unpivot_slots
from tripfold.operators.skew import CROWDED, split_crowded
from tripfold.profiles import AGENCY_YEARS, STRICT, STRICT_YEARS


def raw_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL values of ``columns`` as one ``raw`` column (one row per cell)."""
    return (df.select(F.explode(F.array(*[F.col(c).cast("string") for c in columns])).alias("raw"))
              .where(F.col("raw").isNotNull()))


def flight_token_profile(spark: SparkSession, sources: list[tuple[DataFrame, Layout]]) -> DataFrame:
    """Every distinct raw flight with how each rule would clean or reject it.
    The rules are evaluated through their SQL functions."""
    cells = None
    for df, layout in sources:
        part = raw_cells(df, layout.flights)
        cells = part if cells is None else cells.unionAll(part)
    counts = cells.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    register_sql_functions(spark)
    return counts.selectExpr(
        "raw", "occurrences", "canonical_code(raw) AS canonical",
        "normalize_flight(raw) AS normalized", "normalize_spaced_flight(raw) AS spaced_normalized",
        "normalize_flight_or_raw(raw) AS normalized_or_raw", "is_rnk(raw) AS ends_000",
        "is_zero_placeholder(raw) AS zero_placeholder", "is_letter_only(raw) AS letter_only",
        "is_blank(raw) AS blank")


def departure_parse_profile(sources: list[tuple[DataFrame, Layout]]) -> DataFrame:
    cells = None
    for df, layout in sources:
        part = raw_cells(df, layout.departures)
        cells = part if cells is None else cells.unionAll(part)
    counts = cells.groupBy("raw").agg(F.count(F.lit(1)).alias("occurrences"))
    parsed = parse_departure(F.col("raw"), StringType(), years=None)
    return (counts.select("raw", "occurrences", parsed.alias("parsed"))
                  .select("raw", "occurrences", "parsed", F.to_date("parsed").alias("day"),
                          within_years("parsed", STRICT_YEARS).alias("in_strict"),
                          within_years("parsed", AGENCY_YEARS).alias("in_agency")))


def slot_rule_counts(df: DataFrame, layout: Layout, source_table: str) -> DataFrame:
    dep_type = departure_type(df, layout)
    slots = unpivot_slots(df, layout).withColumn(
        "_dep_filled", is_filled(F.col("departure_text").cast("string")))
    filled = slots.where(is_filled("flight") | F.col("_dep_filled"))
    parsed = parse_departure(F.col("departure_text"), dep_type, years=None)
    flags = filled.select(
        "slot", (~is_filled("flight")).alias("blank_flight"),
        (is_filled("flight") & ends_000(normalize_flight("flight"))).alias("placeholder"),
        is_letter_only("flight").alias("letter_only"),
        parsed.isNull().alias("bad_departure"),
        (parsed.isNotNull() & ~within_years(parsed, STRICT_YEARS)).alias("out_of_years"))
    n = lambda c: F.sum(F.col(c).cast("long")).alias(c)
    return flags.groupBy("slot").agg(
        F.count(F.lit(1)).alias("filled"), n("blank_flight"), n("placeholder"),
        n("letter_only"), n("bad_departure"), n("out_of_years")).select(
        F.lit(source_table).alias("source_table"), "*")


def data_quality_summary(sources: list[tuple[DataFrame, Layout, str]]) -> DataFrame:
    out = None
    for df, layout, name in sources:
        part = slot_rule_counts(df, layout, name)
        out = part if out is None else out.unionAll(part)
    return out


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_row``, a stable identity of each source row: (file path, row index)
    for Parquet sources, which survives recomputation after an executor loss."""
    try:
        ident = F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("idx"))
        return df.select("*", ident.alias("_row"))
    except AnalysisException:
        ident = F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("idx"))
        return df.select("*", ident.alias("_row"))


def rejected_legs_strict(df: DataFrame, layout: Layout = BOOKINGS, crowded: int = CROWDED) -> DataFrame:
    """Slots the strict job drops, with the first reason that drops them.

    Repeats are kept.  Every leg carries its row identity, so exactly one copy
    of each (key, departure) winner is kept and every other leg of the group
    is reported.  Slots with another reason are reported where they are read; the
    others are shuffled once, by key.  For keys with more than ``crowded`` such legs the
    winner is found by an aggregate that combines map-side and joined back.
    """
    dep_type = departure_type(df, layout)
    slots = unpivot_slots(with_row_identity(df), layout, extra=("_row",))
    filled = slots.where(is_filled("flight") | is_filled(F.col("departure_text").cast("string")))
    parsed = filled.select("*", normalize_flight("flight").alias("_flight"),
                           parse_departure(F.col("departure_text"), dep_type, years=None).alias("_departure"))
    tagged = parsed.select("*", F.when(~is_filled("flight"), "no_flight")
                                 .when(F.col("_departure").isNull(), "bad_departure")
                                 .when(~within_years("_departure", STRICT.years), "out_of_years")
                                 .when(ends_000("_flight"), "placeholder").alias("_early"))
    key = list(layout.key)
    order = ["slot", "_flight", "origin", "destination", *layout.non_key_header, "_row"]
    few, many = split_crowded(tagged.where(F.col("_early").isNull()), key, crowded)
    first = Window.partitionBy(*key, "_departure").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    few = few.repartition(*key).withColumn("_rank", F.row_number().over(first)).where("_rank > 1")
    group = F.struct(*key, "_departure").alias("_group")
    winners = many.groupBy(group).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_win"))
    many = many.select("*", group).join(winners, "_group").where(
        F.struct("_row", "slot") != F.struct(F.col("_win._row"), F.col("_win.slot")))
    out = [*layout.header, "slot", "flight", F.col("departure_text").cast("string").alias("departure_text"),
           F.coalesce("_early", F.lit("duplicate_departure")).alias("reason")]
    early = tagged.where(F.col("_early").isNotNull())
    return early.select(*out).unionAll(few.select(*out)).unionAll(many.select(*out))


REASONS = ("no_flight", "bad_departure", "out_of_years", "placeholder", "duplicate_departure")


def quarantine_counts(rejected: DataFrame, legs: DataFrame, slots: int = BOOKINGS.slots) -> DataFrame:
    """Rejected slots per slot and reason, next to the legs kept from that slot.

    ``rejected`` comes from :func:`rejected_legs_strict`, ``legs`` are the kept
    ones.  Every slot and reason has a row, also without rejected slots.
    """
    counted = rejected.select("slot", "reason", F.lit(1).alias("r"), F.lit(0).alias("k")).unionAll(
        legs.select("slot", F.lit(None).cast("string"), F.lit(0), F.lit(1))).groupBy("slot", "reason").agg(
        F.sum("r").alias("r"), F.sum("k").alias("k"))
    per_slot = counted.groupBy("slot").agg(F.sum("k").alias("kept_legs"), F.map_from_entries(
        F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("reason", "r")))).alias("by_reason"))  # five at most
    every = legs.sparkSession.range(1, slots + 1).select(F.col("id").cast("int").alias("slot"), F.explode(F.array(*map(F.lit, REASONS))).alias("reason"))
    return every.join(per_slot, "slot", "left").select("slot", "reason", *(
        F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
            (F.try_element_at("by_reason", F.col("reason")), "rejected"), (F.col("kept_legs"), "kept_legs"))))


def repeated_source_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))


def pax_name_variants(df: DataFrame) -> DataFrame:
    named = df.where(F.col("PaxName").isNotNull()).select(
        "BookingRef", F.upper(F.trim("PaxName")).alias("canonical"), "PaxName")
    return (named.groupBy("BookingRef", "canonical")
                 .agg(F.array_sort(F.collect_set("PaxName")).alias("variants"),
                      F.count(F.lit(1)).alias("rows"))
                 .where(F.size("variants") >= 2))


def ticket_reuse(df: DataFrame, key=("PaxName", "BookingRef")) -> DataFrame:
    t = df.select(F.trim("ETicketNo").alias("ticket"), F.struct(*key).alias("k"))
    return (t.where(F.col("ticket").isNotNull() & (F.col("ticket") != ""))
             .groupBy("ticket").agg(F.count_distinct("k").alias("keys"),
                                    F.count(F.lit(1)).alias("rows"))
             .where(F.col("keys") >= 2))


EXPECTED_TEXT = "string"
DEPARTURE_TYPES = {"string", "date", "timestamp", "timestamp_ntz"}
SCHEMA_CHECK = StructType([StructField("source_table", StringType()),
                           StructField("column", StringType()),
                           StructField("status", StringType()),
                           StructField("actual_type", StringType())])


def schema_findings(df: DataFrame, layout: Layout, optional: tuple[str, ...] = ()) -> list[tuple]:
    """(column, status, actual_type) in expected-then-extra order."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c in layout.columns:
        if c not in actual:
            out.append((c, "missing", None))
            continue
        allowed = DEPARTURE_TYPES if c in layout.departures else {EXPECTED_TEXT}
        out.append((c, "ok" if actual[c] in allowed else "bad_type", actual[c]))
    for c in optional:
        if c in actual:
            out.append((c, "ok" if actual[c] == EXPECTED_TEXT else "bad_type", actual[c]))
    for c, t in actual.items():
        if c not in layout.columns and c not in optional:
            out.append((c, "extra", t))
    return out


def source_schema_check(spark: SparkSession, sources: list[tuple[str, DataFrame, Layout, tuple]]) -> DataFrame:
    rows = []
    for name, df, layout, optional in sources:
        rows.extend((name, c, s, t) for c, s, t in schema_findings(df, layout, optional))
    return spark.createDataFrame(rows, SCHEMA_CHECK)


def upload_file_report(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Per agency workbook: rows, distinct keys, usable legs and their range."""
    key = F.struct(*[F.col(k) for k in AGENCY.key])
    rows = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct(key).alias("keys"))
    usable = legs.groupBy(F.col("source_file").alias("_f")).agg(
        F.count(F.lit(1)).alias("usable_legs"), F.min("departure").alias("first_departure"),
        F.max("departure").alias("last_departure"))
    return (rows.join(usable, rows["source_file"] == usable["_f"], "left")
                .select("source_file", "rows", F.coalesce("usable_legs", F.lit(0)).alias("usable_legs"),
                        "keys", "first_departure", "last_departure")
                .select("source_file", "rows", "keys", "usable_legs", "first_departure",
                        "last_departure"))
