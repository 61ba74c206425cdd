"""Trip segmentation: number the legs of each group into trips.

Every rule compares a leg with the *previous* leg of its group in a total
order and starts a new trip when ``breaks(departure, previous_departure)``
holds (the first leg always starts one).  The outputs are

* ``trip_no`` - 1-based running count of trip starts in the group,
* ``seq``     - 1-based position of the leg inside its trip,
* ``prev_*``  - the previous leg's values of the ``carry`` columns.

:func:`number_parts` numbers whole tables: keys of ordinary size meet in one task
each and move once, the few with very many legs take the distributed form.

:func:`number_trips` is the distributed form.  Legs are dealt once by key and
period (such as a quarter), which spreads one hot group over many tasks and keeps
the legs of one booking together.  They are deduplicated and numbered inside
buckets (a period, or one slot of it) where they are; a one-row-per-bucket
summary then carries the running counts and the bucket's last leg across bucket
edges, and is joined back.  A group therefore never has to fit one task: only
its bucket summaries meet, and their number is bounded by the bucket grid
(7 slots x the quarters of the year window), not by the data volume.

:func:`number_trips_per_key` is the textbook single-window form: one task
sorts a whole group.  It suits groups of bounded size, and is the
brute-force reference for tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.operators.dedupe import first_per_group
from tripfold.operators.skew import CROWDED, split_crowded

BreakRule = Callable[[Column, Column], Column]

_UNB = Window.unboundedPreceding


def number_trips(legs: DataFrame, key: list[str], order: list[str], ts: str,
                 buckets: list[Column], breaks: BreakRule,
                 carry: tuple[str, ...] = (), first_by: list[str] | None = None) -> DataFrame:
    """Distributed trip numbering.

    ``order`` must be a total order inside each ``key`` group (no ties), and
    sorting by ``buckets`` then ``order`` must equal sorting by ``order``.  The
    last bucket is the period that legs are dealt by, and depends on ``ts`` only.
    ``key`` columns may be NULL; NULL is one group.  ``ts`` must be non-NULL.
    With ``first_by``, only the first leg by these columns is kept of each key
    and ``ts``.
    """
    carry = tuple(dict.fromkeys((ts, *carry)))
    # Key and period travel as one non-nullable struct: NULL key parts stay one group, and
    # both sides of the join below share the partitioning that the legs get here.
    home, period = "_home", "_period"
    x = legs.select(F.struct(*[F.col(k) for k in key], buckets[-1].alias(period)).alias(home),
                    *[F.col(c) for c in legs.columns if c not in key]).repartition(home)
    if first_by:
        x = first_per_group(x, [home, ts], first_by)
    inner = [f"_b{i}" for i in range(len(buckets) - 1)]
    x = x.select("*", *[b.alias(name) for name, b in zip(inner, buckets)])
    part = [home, *inner]
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(_UNB, Window.currentRow)

    # Columns that share a window are added together, so that each step is one pass over the
    # sorted legs: position and previous leg first, then the breaks counted so far.
    x = x.withColumn("_leg", F.struct(*[F.col(c) for c in carry]))
    x = x.select("*", F.row_number().over(w).alias("_li"), F.lag("_leg").over(w).alias("_lprev"))
    x = x.select("*", F.when(F.col("_li") > 1, breaks(F.col(ts), F.col(f"_lprev.{ts}")).cast("int"))
                       .otherwise(F.lit(0)).alias("_lbrk"))
    x = x.select("*", F.when(F.col("_lbrk") == 1, F.col("_li")).alias("_lstart"))

    summary = x.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_lbrk").alias("_nb"),
        F.max("_lstart").alias("_lastb"),
        F.min_by(F.col(ts), F.col("_li")).alias("_first_ts"),
        F.max_by("_leg", F.col("_li")).alias("_last"),
    )
    summary = summary.select(F.struct(*[F.col(home)[k].alias(k) for k in key]).alias("_kg"),
                             F.col(home)[period].alias(period), *[c for c in summary.columns if c != home])
    ws = Window.partitionBy("_kg").orderBy(*inner, period)
    before = ws.rowsBetween(_UNB, -1)
    summary = summary.select("*", F.lag("_last").over(ws).alias("_prev"),
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_legs_before"))
    summary = summary.select("*", F.when(F.col("_prev").isNull(), F.lit(1))
                                   .otherwise(breaks(F.col("_first_ts"), F.col(f"_prev.{ts}")).cast("int"))
                                   .alias("_fb"))
    summary = summary.select(
        "*", (F.col("_fb") + F.col("_nb")).alias("_starts"),
        F.when(F.col("_lastb").isNotNull(), F.col("_legs_before") + F.col("_lastb"))
         .when(F.col("_fb") == 1, F.col("_legs_before") + 1).alias("_brank"))
    summary = summary.select(F.struct(*[F.col("_kg")[k].alias(k) for k in key], period).alias(f"_of{home}"),
                             *[F.col(c).alias(f"_of{c}") for c in inner], "_prev", "_fb", "_legs_before",
                             F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_trips_before"),
                             F.max("_brank").over(before).alias("_brank_before"))

    x = x.select("*", F.sum("_lbrk").over(upto).alias("_lcum"), F.max("_lstart").over(upto).alias("_llast"))
    # Only the struct that legs are dealt by is compared as equal, so that they stay where they
    # are; a range of one value finds the bucket among the few of a period.
    same = [F.col(home) == F.col(f"_of{home}")]
    same += [F.col(c).between(F.col(f"_of{c}"), F.col(f"_of{c}")) for c in inner]
    y = x.join(summary, on=same, how="inner")
    last_break = (F.when(F.col("_llast").isNotNull(), F.col("_legs_before") + F.col("_llast"))
                   .when(F.col("_fb") == 1, F.col("_legs_before") + 1)
                   .otherwise(F.col("_brank_before")))
    prev = F.when(F.col("_li") > 1, F.col("_lprev")).otherwise(F.col("_prev"))
    out_cols = [F.col(home)[c].alias(c) if c in key else F.col(c) for c in legs.columns]
    out_cols.append((F.col("_trips_before") + F.col("_fb") + F.col("_lcum")).cast("long")
                    .alias("trip_no"))
    out_cols.append((F.col("_legs_before") + F.col("_li") - last_break + 1).cast("int")
                    .alias("seq"))
    out_cols.extend(prev[c].alias(f"prev_{c}") for c in carry)
    return y.select(*out_cols)


def number_trips_per_key(legs: DataFrame, key: list[str], order: list[str], ts: str,
                         breaks: BreakRule, carry: tuple[str, ...] = ()) -> DataFrame:
    """Single-window trip numbering (one task per key group)."""
    carry = tuple(dict.fromkeys((ts, *carry)))
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(_UNB, Window.currentRow)
    x = legs.select("*", F.row_number().over(w).alias("_li"), *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    start = F.when(F.col(f"prev_{ts}").isNull(), F.lit(1)).otherwise(
        breaks(F.col(ts), F.col(f"prev_{ts}")).cast("int"))
    x = x.withColumn("_start", start)
    x = x.select("*", F.sum("_start").over(upto).cast("long").alias("trip_no"),
                 F.max(F.when(F.col("_start") == 1, F.col("_li"))).over(upto).alias("_first"))
    return x.select(*legs.columns, "trip_no", (F.col("_li") - F.col("_first") + 1).cast("int").alias("seq"),
                    *[f"prev_{c}" for c in carry])


def number_parts(legs: DataFrame, key: list[str], order: list[str], ts: str, buckets: list[Column],
                 breaks: BreakRule, carry: tuple[str, ...] = (), first_by: list[str] | None = None,
                 crowded: int = CROWDED) -> list[DataFrame]:
    """Trip numbering of all ``legs``, in two tables that share no key; arguments as
    for :func:`number_trips`.

    Legs of ordinary keys are shuffled once, by key, and what is grouped by key
    later on stays in place.  Keys with more than ``crowded`` legs are spread."""
    few, many = split_crowded(legs, key, crowded)
    few = few.repartition(*key)
    if first_by:
        few = first_per_group(few, [*key, ts], first_by)
    return [number_trips_per_key(few, key, order, ts, breaks, carry),
            number_trips(many, key, order, ts, buckets, breaks, carry, first_by)]


# Break rules -------------------------------------------------------------

def backward_or_gap(hours: int) -> BreakRule:
    """Strict rule: a backward step or a forward gap of more than ``hours``."""
    from tripfold.functions.departures import gap_over

    return lambda cur, prev: (cur < prev) | gap_over(prev, cur, hours)


def forward_gap(hours: int) -> BreakRule:
    """Only a forward gap of more than ``hours`` starts a trip."""
    from tripfold.functions.departures import gap_over

    return lambda cur, prev: gap_over(prev, cur, hours)


def day_gap(days: int = 1) -> BreakRule:
    """The date is more than ``days`` calendar days after the previous one."""
    return lambda cur, prev: F.datediff(cur, prev) > days
