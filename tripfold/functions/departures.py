"""Departure parsing and the gap tests used by the trip rules.

One parse rule serves every profile: after trimming spaces the text must be
``yyyy-MM-dd`` or ``yyyy/MM/dd``, optionally followed by one space or ``T`` and
``HH:mm``, optional ``:ss`` and an optional fraction.  Anything else - other
orders such as ``dd.MM.yyyy``, impossible days, ``n/a`` - is NULL.  Values that
are already timestamps or dates are used as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

DEPARTURE_SHAPE = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_departure(c: Column | str, source_type: DataType | None = None,
                    years: tuple[int, int] | None = (1990, 2100)) -> Column:
    """Local departure as ``timestamp_ntz``; NULL when unparseable or outside
    the inclusive year window (``years=None`` means no bounds)."""
    c = _col(c)
    if source_type is None or isinstance(source_type, StringType):
        text = F.trim(c)
        iso = F.translate(text, "/T", "- ")
        shaped = text.rlike(DEPARTURE_SHAPE)
        if years is not None:  # the text starts with its year, so it is parsed once, and only inside the window
            shaped &= text.substr(1, 4).between(*(f"{y:04d}" for y in years))
        return F.when(shaped, iso.try_cast("timestamp_ntz"))
    elif isinstance(source_type, (TimestampNTZType, TimestampType, DateType)):
        ts = c.cast("timestamp_ntz")
    else:
        raise TypeError(f"unsupported departure type {source_type.simpleString()}")
    if years is None:
        return ts
    return F.when(within_years(ts, years), ts)


def within_years(ts: Column | str, years: tuple[int, int]) -> Column:
    """Inclusive year window; FALSE for NULL."""
    lo, hi = years
    return F.coalesce(F.year(_col(ts)).between(lo, hi), F.lit(False))


def gap_over(prev: Column | str, cur: Column | str, hours: int) -> Column:
    """``cur - prev`` is more than ``hours`` hours (exact elapsed time)."""
    return _col(cur) > _col(prev) + F.make_dt_interval(F.lit(0), F.lit(hours))


def floored_day_within(prev: Column | str, cur: Column | str, days: int = 1) -> Column:
    """``abs(floor((cur - prev) / 1 day)) <= days``, i.e.
    ``-days*24h <= gap < (days+1)*24h``; NULL when either side is NULL."""
    prev, cur = _col(prev), _col(cur)
    lo = prev - F.make_dt_interval(F.lit(days))
    hi = prev + F.make_dt_interval(F.lit(days + 1))
    return (cur >= lo) & (cur < hi)
