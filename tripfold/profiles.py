"""Named rule sets.

The six rule sets give different trips for the same input, so each is kept as a
named, immutable profile.  Keyed profiles (``strict``, ``strict_first``,
``forward_gap``, ``agency``) split a passenger key's legs; ``booking_days``
splits a booking reference's dates; the row-scope profiles (``row_days``,
``row_elapsed``) split each source row on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from tripfold.layout import AGENCY, BOOKINGS, Layout


@dataclass(frozen=True)
class KeyedProfile:
    """Rules of a job that groups legs by passenger key.

    flight_rule: ``normalize`` (strip zeros after 2-3 letters) or ``spaced``
        (also drop white space between carrier and digits).
    placeholder: ``ends_000`` on the cleaned flight, ``zero`` (carrier then only
        zeros) or ``letter_only`` (1-2 letters).
    order: ``slot`` orders a key's legs by (slot, departure); ``time`` by
        (departure, slot).
    backward_breaks: a departure earlier than the previous leg's starts a trip.
    header_rule: ``first_non_null`` in leg order, or ``first_leg`` (even NULL).
    keep_ticket: carry the ticket column (agency) instead of writing NULL.
    """

    name: str
    layout: Layout
    flight_rule: str
    placeholder: str
    years: tuple[int, int]
    order: str
    backward_breaks: bool
    gap_hours: int
    header_rule: str
    keep_ticket: bool
    ticket_column: str | None


STRICT = KeyedProfile("strict", BOOKINGS, "normalize", "ends_000", (1990, 2100), "slot",
                      True, 36, "first_non_null", False, "ETicketNo")
STRICT_FIRST = KeyedProfile("strict_first", BOOKINGS, "normalize", "ends_000", (1990, 2100),
                            "slot", True, 36, "first_leg", False, "ETicketNo")
FORWARD_GAP = KeyedProfile("forward_gap", BOOKINGS, "normalize", "zero", (1990, 2100), "slot",
                           False, 36, "first_non_null", False, "ETicketNo")
AGENCY_PROFILE = KeyedProfile("agency", AGENCY, "spaced", "letter_only", (1990, 2027), "time",
                              False, 36, "first_non_null", True, None)

KEYED_PROFILES = {p.name: p for p in (STRICT, STRICT_FIRST, FORWARD_GAP, AGENCY_PROFILE)}

# Year windows per profile, also used by the profiling reports.
STRICT_YEARS = (1990, 2100)
AGENCY_YEARS = (1990, 2027)
