"""The date range that a report covers."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


class DateSlice(NamedTuple):
    """A sub-range of a period, from ``start`` (inclusive) to ``end`` (exclusive)."""

    slice_id: int
    start: date
    end: date


@dataclass(frozen=True)
class Period:
    """The date range from ``start`` (inclusive) to ``run_date`` (exclusive)."""

    start: date
    run_date: date

    def __post_init__(self) -> None:
        if self.start >= self.run_date:
            raise ValueError(
                f"the start {self.start} must lie before the run date {self.run_date}"
            )

    def slices(self, months: int) -> list[DateSlice]:
        """Split the period into slices of ``months`` months; the last slice ends at the run date."""
        if months < 1:
            raise ValueError("a slice must last at least one month")
        starts: list[date] = []
        while (start := add_months(self.start, months * len(starts))) < self.run_date:
            starts.append(start)
        ends = [*starts[1:], self.run_date]
        return [
            DateSlice(slice_id, *bounds)
            for slice_id, bounds in enumerate(zip(starts, ends))
        ]


def add_months(base_date: date, months: int) -> date:
    """Add ``months`` to ``base_date``, clamping to the last day of a shorter month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


# Pinned so that a job called without dates is reproducible. The CLI defaults to today as the run date.
DEFAULT_PERIOD = Period(start=date(2019, 1, 1), run_date=date(2024, 6, 1))

# Slice lengths in months. Reports count a deficiency or device once per slice in which it appears.
DEFICIENCY_SLICE_MONTHS = 24
DEVICE_SLICE_MONTHS = 48
