"""Column expressions shared by all jobs (JVM-side, codegen friendly)."""

from tripfold.functions.flights import (
    canonical_code,
    carrier,
    ends_000,
    is_blank,
    is_letter_only,
    is_zero_placeholder,
    normalize_flight,
    normalize_flight_or_raw,
    normalize_spaced_flight,
)
from tripfold.functions.departures import (
    floored_day_within,
    gap_over,
    parse_departure,
    within_years,
)
