"""Erase passengers from every table that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.functions.passengers import filled_code, passenger_name
from tripfold.layout import Layout
from tripfold.operators.skew import split_by_asked
from tripfold.sources.catalog import drop_previous, put_in_place, restore_table, stage_table

REPORT = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"


def passengers(rows: DataFrame, layout: Layout) -> DataFrame:
    """The different passengers of ``rows``, as erasure requests; those without a name or reference are none."""
    name, booking = layout.key
    return rows.select(passenger_name(name).alias("passenger"), filled_code(booking).alias("booking")).dropna().distinct()


def erase_passengers(spark: SparkSession, tables: dict[str, Layout], requests: DataFrame) -> DataFrame:
    """Remove every row of the requested passengers from ``tables`` and report the rows of each.

    ``requests`` has the columns of :func:`passengers` and must not read any of
    the tables, which change one after the other.  Each is written anew beside
    the old one, whose files are emptied before it goes.  A table without such rows
    is only read.  A stopped run can be repeated; it then reports what was left to remove.
    """
    asked = requests.select(F.col("passenger").alias("_passenger"), F.col("booking").alias("_booking"))
    report = []
    for table, layout in tables.items():
        restore_table(spark, table)
        drop_previous(spark, table, wipe=True)  # of a run that stopped before this step
        rows, (name, booking) = spark.table(table), layout.key
        is_asked = (passenger_name(rows[name]) == asked["_passenger"]) & (filled_code(rows[booking]) == asked["_booking"])
        maybe, others = split_by_asked(rows, [passenger_name(rows[name]), filled_code(rows[booking])], asked)
        before = after = rows.count()
        if not maybe.join(asked, is_asked, "left_semi").isEmpty():
            staged, after = stage_table(others.unionAll(maybe.join(asked, is_asked, "left_anti")), table)
            put_in_place(spark, staged, table, wipe=True)
        report.append((table, before, before - after, after))
    return spark.createDataFrame(report, REPORT)
