"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.period import Period

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def calendar_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def week_start(column: str) -> Column:
    """Truncate a date or timestamp column to the Monday of its week."""
    return F.trunc(calendar_date(column), "week")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return F.trunc(calendar_date(column), "month")


def period_months(period: Period) -> Column:
    """Return an array with the first day of every month that overlaps ``period``."""
    last_day = period.run_date - timedelta(days=1)
    return F.sequence(
        F.lit(period.start.replace(day=1)), F.lit(last_day), F.expr("INTERVAL 1 MONTH")
    )


def slice_id(column: str, period: Period, months: int) -> Column:
    """Return the zero-based index of the slice containing a timestamp within ``period``."""
    index = F.lit(0)
    for period_slice in period.slices(months)[1:]:
        index += (F.col(column) >= start_of_day(period_slice.start)).cast("int")
    return index


def date_slice(column: str, period: Period, months: int) -> Column:
    """Return the struct ``(slice_id, slice_start, slice_end)`` for a timestamp within ``period``."""
    bounds = F.lit(
        [period_slice.start for period_slice in period.slices(months)]
        + [period.run_date]
    )
    index = slice_id(column, period, months)
    return F.struct(
        index.alias("slice_id"),
        bounds[index].alias("slice_start"),
        bounds[index + 1].alias("slice_end"),
    )


def parse_creation_date(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of ``text``, or return null if invalid. Any time zone is ignored."""
    return F.when(
        F.rlike(text, F.lit(_DATE_PATTERN)), F.substring(text, 1, 10)
    ).try_cast("date")


def parse_creation_year(text: Column | str) -> Column:
    """Return the year of the date parsed by :func:`parse_creation_date`."""
    return F.year(parse_creation_date(text))


def parse_timestamp(column: str, strict: bool = False) -> Column:
    """Parse a column of ISO 8601 strings as timestamps, returning null for invalid values.

    ``strict`` accepts only ``yyyy-MM-ddTHH:mm:ss``. Otherwise the time may be omitted, be separated
    by a space, or include fractional seconds or a time zone. The time zone is ignored.
    """
    text = F.col(column)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN if strict else _DATE_PATTERN), text
    ).try_cast("timestamp_ntz")
