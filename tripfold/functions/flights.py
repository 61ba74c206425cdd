"""Flight-number cleaning rules.

All patterns are anchored with ``\\A``/``\\z`` so a trailing line break never
matches as the end of the value, and use ASCII classes: letters are A-Z and
digits 0-9 only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2-3 carrier letters then digits; group 2 drops leading zeros but keeps one digit.
CARRIER_DIGITS = r"\A([A-Z]{2,3})0*([0-9]+)\z"
# The same, allowing white space between the carrier and the digits.
SPACED_CARRIER_DIGITS = r"\A([A-Z]{2,3})\s*0*([0-9]+)\z"
# Carrier letters followed only by zeros, e.g. TK000.
ZERO_PLACEHOLDER = r"\A[A-Z]{2,3}0+\z"
# One or two letters and nothing else, e.g. VO.
LETTER_ONLY = r"\A[A-Z]{1,2}\z"
# Leading carrier letters of a letters-then-digits flight.
CARRIER_PREFIX = r"\A([A-Z]{2,3})[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_code(c: Column | str) -> Column:
    """Trim spaces (U+0020 only) and upper-case."""
    return F.upper(F.trim(_col(c)))


def normalize_flight(c: Column | str) -> Column:
    """Canonical code with leading zeros stripped after a 2-3 letter carrier.

    ``tk0012`` -> ``TK12``, ``TK000`` -> ``TK0``; anything else (``6E012``)
    is only canonicalised.
    """
    return F.regexp_replace(canonical_code(c), CARRIER_DIGITS, "$1$2")


def normalize_spaced_flight(c: Column | str) -> Column:
    """As :func:`normalize_flight`, also removing white space between carrier
    and digits (``TK 012`` -> ``TK12``)."""
    return F.regexp_replace(canonical_code(c), SPACED_CARRIER_DIGITS, "$1$2")


def normalize_flight_or_raw(c: Column | str) -> Column:
    """Normalised flight when the canonical form is carrier + digits,
    otherwise the untouched raw value."""
    c = _col(c)
    return F.when(canonical_code(c).rlike(CARRIER_DIGITS), normalize_flight(c)).otherwise(c)


def ends_000(flight: Column | str) -> Column:
    """Placeholder test of the strict rules; FALSE (not NULL) for NULL."""
    return F.coalesce(_col(flight).endswith("000"), F.lit(False))


def is_zero_placeholder(c: Column | str) -> Column:
    """Carrier letters then only zeros (after trim/upper); FALSE for NULL."""
    return F.coalesce(canonical_code(c).rlike(ZERO_PLACEHOLDER), F.lit(False))


def is_letter_only(c: Column | str) -> Column:
    """One or two letters only (after trim/upper); FALSE for NULL."""
    return F.coalesce(canonical_code(c).rlike(LETTER_ONLY), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def carrier(flight: Column | str) -> Column:
    """Marketing carrier of a cleaned flight: the leading 2-3 letters of a
    letters-then-digits flight, else its first two characters."""
    flight = _col(flight)
    prefix = F.regexp_extract(flight, CARRIER_PREFIX, 1)
    return F.when(prefix != F.lit(""), prefix).otherwise(F.substring(flight, 1, 2))
