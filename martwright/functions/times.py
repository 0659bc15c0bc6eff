"""Date and time arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` convert these values through the session time
zone, shifting any that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    hour,
    lit,
    timestamp_add,
    trunc,
)

from martwright.functions.names import as_column

UNITS = (
    "microsecond",
    "millisecond",
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "month",
    "quarter",
    "year",
)


def timestamp_literal(ts: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def load_time() -> Column:
    """Return the write query's start timestamp, which is constant across rows and retries."""
    return current_timestamp()


def shift_time(ts: Column | str, amount: int = 1, unit: str = "hour") -> Column:
    """Add ``amount`` units to a timestamp, clamping to month end if the day does not exist."""
    if unit.lower() not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}")
    return timestamp_add(unit.upper(), lit(amount), as_column(ts))


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    ts = as_column(ts)
    return timestamp_add("HOUR", hour(ts), ts.cast("date").cast("timestamp_ntz"))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing the timestamp."""
    return trunc(as_column(ts).cast("date"), "week")


def is_on_dates(ts: Column | str, dates: Iterable[date]) -> Column:
    """Return whether a timestamp or date falls on any of ``dates``.

    File skipping only applies when the column is a date.
    """
    date_literals = [lit(str(day)).cast("date") for day in sorted(set(dates))]
    return (
        as_column(ts).cast("date").isin(date_literals) if date_literals else lit(False)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")
