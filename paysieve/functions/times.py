"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff``, ``date_format`` and ``date_trunc`` all convert through the session time zone and give wrong
results around DST transitions, so durations are computed on epoch microseconds instead.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.numbers import as_column, int_divide

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string such as ``2025-04-01 00:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, without any time zone conversion."""
    return int_divide(
        as_column(timestamp) - timestamp_literal("1970-01-01"),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def from_micros(epoch_micros: Column | int) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`to_micros`."""
    return timestamp_literal("1970-01-01") + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.lit(epoch_micros)


def whole_days(elapsed_micros: Column) -> Column:
    """Return the number of complete 24-hour periods in a non-negative duration."""
    return int_divide(elapsed_micros, F.lit(DAY_MICROS))


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first date of its ``month`` or ``quarter``."""
    return F.trunc(F.to_date(timestamp), period)


def within_months(timestamp_col: str, start: date, months: int) -> Column:
    """Check whether a timestamp is in ``[start, start + months)``, as a range filter that allows predicate pushdown."""
    end = F.add_months(F.lit(str(start)), months).cast("timestamp_ntz")
    return (F.col(timestamp_col) >= timestamp_literal(str(start))) & (
        F.col(timestamp_col) < end
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def format_audit_timestamp(utc_time: datetime | None = None) -> str:
    """Format a UTC time (default: now) as an ISO 8601 string ending in ``Z``."""
    return f"{utc_time or utc_now():%Y-%m-%dT%H:%M:%S.%f}Z"
