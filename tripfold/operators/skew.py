"""Set apart the groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one group that a task may have to sort, and counters that groups share.
CROWDED, COUNTERS = 1_000_000, 1 << 14


def _counter(group: list[str] | list[Column], counters: int = COUNTERS) -> Column:
    return F.pmod(F.xxhash64(*group), F.lit(counters))


def crowded_counters(rows: DataFrame, group: list[str], crowded: int = CROWDED) -> DataFrame:
    """Counters of groups with more than ``crowded`` rows.

    Groups are counted together by hash, so few numbers move, however many groups there are."""
    counts = rows.groupBy(_counter(group).alias("_counter")).count()
    return counts.where(F.col("count") > crowded).select("_counter")


def split_by_counters(rows: DataFrame, group: list[str], full: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` of groups whose counter is not in ``full``, and of the others; NULL is a
    group value, and no group is in both tables."""
    full = F.broadcast(full)  # at most one row per counter
    few, many = (rows.join(full, _counter(group) == full["_counter"], how) for how in ("left_anti", "left_semi"))
    return few, many


def split_crowded(rows: DataFrame, group: list[str], crowded: int = CROWDED) -> tuple[DataFrame, DataFrame]:
    """``rows`` of ordinary groups, and those of groups with more than ``crowded`` rows
    or that share the counter of one."""
    return split_by_counters(rows, group, crowded_counters(rows, group, crowded))


def split_by_asked(rows: DataFrame, group: list[Column], asked: DataFrame,
                   counters: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``group`` may be a row of ``asked``, and those for which it cannot be.

    Only hashes of ``asked`` are broadcast, at most ``counters`` of them, so that a join
    with few of many rows need not shuffle all of them.  The first part still has to be joined."""
    hashes = F.broadcast(asked.select(_counter(asked.columns, counters).alias("_counter")).distinct())
    maybe, never = (rows.join(hashes, _counter(group, counters) == hashes["_counter"], how) for how in ("left_semi", "left_anti"))
    return maybe, never
