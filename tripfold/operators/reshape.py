"""Wide <-> long reshaping.

* :func:`unpivot_slots` - one row per slot (flight, departure, origin,
  destination) from a wide row, in a single scan via ``inline``.
* :func:`pivot_trips` - one wide row per trip from numbered legs, with
  conditional aggregates that combine map-side (a trip with very many legs
  never has to sit in one buffer).
* :func:`split_connections` - one or more rows per connected trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripfold.layout import Layout


def _maybe(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """Column ``name`` if the frame has it, else a typed NULL (absent slots)."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def departure_type(df: DataFrame, layout: Layout):
    """Spark type of the first present departure column (string if none)."""
    for name in layout.departures:
        if name in df.columns:
            return df.schema[name].dataType
    return StringType()


def unpivot_slots(df: DataFrame, layout: Layout, extra: tuple[str, ...] = (),
                  departure_name: str = "departure_text") -> DataFrame:
    """Every slot of every row: header (+ ``extra``), ``slot``, raw ``flight``,
    raw departure, ``origin`` (airport i) and ``destination`` (airport i+1).

    Slots whose columns are absent from ``df`` yield NULLs, so a short export
    reads like a full-width source.  Nothing is filtered or cleaned here.
    """
    dep_type = departure_type(df, layout).simpleString()
    slots = [
        F.struct(
            F.lit(i).alias("slot"),
            _maybe(df, layout.flight(i)).cast("string").alias("flight"),
            _maybe(df, layout.departure(i), dep_type).alias(departure_name),
            _maybe(df, layout.airport(i)).cast("string").alias("origin"),
            _maybe(df, layout.airport(i + 1)).cast("string").alias("destination"),
        )
        for i in range(1, layout.slots + 1)
    ]
    header = [_maybe(df, c).alias(c) for c in (*layout.header, *extra)]
    return df.select(*header, F.inline(F.array(*slots)))


def pivot_trips(legs: DataFrame, layout: Layout, group: list[str], header_cols: list[str],
                header_rule: str, slots: int, departure_type: str,
                null_columns: tuple[str, ...] = (), chained_airports: bool = True) -> DataFrame:
    """One wide row per ``group`` from legs carrying ``seq`` (1-based).

    Leg ``n <= slots`` fills slot ``n``; later legs are not shown.  With
    ``chained_airports`` airport 1 is leg 1's origin and airport ``n + 1`` leg
    ``n``'s destination; otherwise airport ``n`` is leg ``n``'s origin and the
    last airport is NULL.  Header values are the first non-NULL value in leg
    order (``first_non_null``) or the first leg's (``first_leg``).
    """
    seq = F.col("seq")
    aggs = []
    for c in header_cols:
        if header_rule == "first_non_null":
            aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(c))
        elif header_rule == "first_leg":
            aggs.append(F.min_by(F.col(c), seq).alias(c))
        else:
            raise ValueError(f"unknown header rule {header_rule!r}")
    for n in range(1, slots + 1):
        aggs.append(F.max(F.when(seq == n, F.col("flight"))).alias(layout.flight(n)))
    for n in range(1, slots + 1):
        aggs.append(F.max(F.when(seq == n, F.col("departure"))).alias(layout.departure(n)))
    if chained_airports:
        aggs.append(F.max(F.when(seq == 1, F.col("origin"))).alias(layout.airport(1)))
        for n in range(1, slots + 1):
            aggs.append(F.max(F.when(seq == n, F.col("destination"))).alias(layout.airport(n + 1)))
    else:
        for n in range(1, slots + 1):
            aggs.append(F.max(F.when(seq == n, F.col("origin"))).alias(layout.airport(n)))
    out = legs.groupBy(*group).agg(*aggs)
    cols = []
    for c in layout.columns:
        if c in null_columns or (not chained_airports and c == layout.airport(slots + 1)):
            cols.append(F.lit(None).cast("string").alias(c))
        elif c in layout.departures:
            cols.append(F.col(c).cast(departure_type).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def connection_flag(trips: DataFrame, layout: Layout) -> Column:
    """Airports 1-3 all non-NULL (an empty string counts); never NULL."""
    return (F.col(layout.airport(1)).isNotNull() & F.col(layout.airport(2)).isNotNull()
            & F.col(layout.airport(3)).isNotNull())


def split_connections(trips: DataFrame, layout: Layout, all_legs: bool = False) -> DataFrame:
    """Connected trips become one-leg rows; other trips pass unchanged.

    ``all_legs=False`` emits legs 1 and 2 only (the longer tail is lost);
    ``all_legs=True`` emits one row per non-NULL flight slot, conserving legs.
    Rows are produced by one generator, so the trip table is scanned once.
    """
    cols = layout.columns
    header = list(layout.header)

    def one_leg(k: int) -> Column:
        fields = []
        for c in cols:
            if c in header:
                v = F.col(c)
            elif c == layout.flight(1):
                v = F.col(layout.flight(k))
            elif c == layout.departure(1):
                v = F.col(layout.departure(k))
            elif c == layout.airport(1):
                v = F.col(layout.airport(k))
            elif c == layout.airport(2):
                v = F.col(layout.airport(k + 1))
            else:
                v = F.lit(None).cast(trips.schema[c].dataType)
            fields.append(v.alias(c))
        return F.struct(*fields)

    same = F.array(F.struct(*[F.col(c) for c in cols]))
    if all_legs:
        legs = F.filter(F.array(*[one_leg(k) for k in range(1, layout.slots + 1)]),
                        lambda r: r[layout.flight(1)].isNotNull())
    else:
        legs = F.array(one_leg(1), one_leg(2))
    rows = F.when(connection_flag(trips, layout), legs).otherwise(same)
    return trips.select(F.inline(rows)).select(*cols)
