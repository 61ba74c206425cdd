"""Column layouts of the wide booking sources.

A layout names the header columns, the passenger key and the per-slot column
groups of a wide source.  Slot ``i`` flies from airport ``i`` to ``i + 1``.
Everything inside the jobs works on the long "leg" form; wide columns only
exist at the edges (reading a source, writing a trip table).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    name: str
    header: tuple[str, ...]
    key: tuple[str, ...]
    slots: int
    flight_fmt: str
    departure_fmt: str
    airport_fmt: str

    def flight(self, i: int) -> str:
        return self.flight_fmt.format(i)

    def departure(self, i: int) -> str:
        return self.departure_fmt.format(i)

    def airport(self, i: int) -> str:
        return self.airport_fmt.format(i)

    @property
    def flights(self) -> list[str]:
        return [self.flight(i) for i in range(1, self.slots + 1)]

    @property
    def departures(self) -> list[str]:
        return [self.departure(i) for i in range(1, self.slots + 1)]

    @property
    def airports(self) -> list[str]:
        return [self.airport(i) for i in range(1, self.slots + 2)]

    @property
    def columns(self) -> list[str]:
        """Wide column order: header, flights, departures, airports."""
        return [*self.header, *self.flights, *self.departures, *self.airports]

    @property
    def non_key_header(self) -> list[str]:
        return [c for c in self.header if c not in self.key]

    def with_slots(self, slots: int, name: str | None = None) -> "Layout":
        return Layout(name or self.name, self.header, self.key, slots,
                      self.flight_fmt, self.departure_fmt, self.airport_fmt)


# Booking extract: 6 header columns, 7 slots, 8 airports (28 columns).
BOOKINGS = Layout(
    name="bookings",
    header=("PaxName", "BookingRef", "ETicketNo", "ClientCode", "Airline", "JourneyType"),
    key=("PaxName", "BookingRef"),
    slots=7,
    flight_fmt="FlightNumber{}",
    departure_fmt="DepartureDateLocal{}",
    airport_fmt="Airport{}",
)

# Typed short export: same names, only 5 slots and 6 airports (22 columns).
BOOKING_EXPORT = BOOKINGS.with_slots(5, name="booking_export")

# Travel-agency workbook rows: 5 header columns, 6 slots, 7 airports.
AGENCY = Layout(
    name="agency_bookings",
    header=("pax_name", "pnr_crs", "pnr_airline", "airlines", "ticket_number"),
    key=("pax_name", "pnr_crs"),
    slots=6,
    flight_fmt="s{}_flt_no",
    departure_fmt="s{}_date",
    airport_fmt="airport_{}",
)

LAYOUTS = {layout.name: layout for layout in (BOOKINGS, BOOKING_EXPORT, AGENCY)}


class MissingHeaderColumn(ValueError):
    """A source lacks a header column that the job needs."""


def require_header(df, layout: Layout) -> None:
    """Stop before a job runs on a source without all of its header columns."""
    missing = [c for c in layout.header if c not in df.columns]
    if missing:
        raise MissingHeaderColumn(f"{layout.name}: missing header columns {missing}")
