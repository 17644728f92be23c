"""Date expressions. For ``timestamp_ntz`` inputs, all are independent of the session time zone."""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, to_date, trunc, weekday


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return weekday(day) + 1


def month_start(ts: Column | str) -> Column:
    """Truncate to the first day of the month, a fixed-width grouping key much cheaper than a formatted string."""
    return trunc(to_date(ts), "month")


def month_label(ts: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(to_date(ts), "yyyy-MM")


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit(day)`` would use Java's legacy calendar, which shifts or rejects early dates."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal, which allows predicate pushdown."""
    return date_literal(day).cast("timestamp_ntz")


def in_periods(
    ts: Column, starts: Collection[date], unit: Literal["day", "month"]
) -> Column:
    """Check whether ``ts`` falls in any of the days or months that begin on ``starts``.

    The overall range predicate can be pushed down to the file scan.
    """
    in_range = (ts >= start_of_day(min(starts))) & (
        ts < start_of_day(max(starts)) + expr(f"INTERVAL 1 {unit}")
    )
    period = month_start(ts) if unit == "month" else to_date(ts)
    return in_range & period.isin(*map(date_literal, starts))
