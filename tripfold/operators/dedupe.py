"""Keep-first deduplication.

``dropDuplicates`` keeps an arbitrary row; every rule here keeps the *first*
row of a group under an explicit total order instead.  The keyed form is a
``groupBy`` with ``min(struct(order..., rest...))``: it combines map-side, so
a group holding a large share of all rows (copies of one row, a placeholder
passenger) is reduced before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """One row per ``group`` (NULL is a value): the smallest by ``order``
    ascending, NULLs first, remaining columns breaking exact ties."""
    rest = [c for c in df.columns if c not in group and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_first")
    out = df.groupBy(*group).agg(packed)
    return out.select(*group, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]) \
              .select(*df.columns)


def keep_first_in_array(items: Column, key) -> Column:
    """Elements of ``items`` that are the first with their ``key`` value."""
    keys = F.transform(items, key)
    return F.filter(items, lambda x, i: F.array_position(keys, key(x)) == i + 1)


def drop_repeats_in_array(items: Column, key) -> Column:
    """Drop an element equal in ``key`` (NULL-safe) to the element before it."""
    return F.filter(items, lambda x, i: (i == 0) | ~key(x).eqNullSafe(key(F.get(items, i - 1))))
