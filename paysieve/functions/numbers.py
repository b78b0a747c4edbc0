"""Exact arithmetic for money and rates.

Floating-point sums depend on row order, so money is summed in integer cents and ratios are rounded with
integer arithmetic. This keeps results deterministic regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def has_hash_in(expression: str, hashes: Iterable[int]) -> Column:
    """Check whether the ``xxhash64`` of a SQL expression is in ``hashes``, as a compact key membership test."""
    in_list = ", ".join(f"{value}L" for value in sorted(set(hashes)))
    return F.expr(f"xxhash64({expression}) IN ({in_list})") if in_list else F.lit(False)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return F.rint(as_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount."""
    return as_column(cents) / 100


def to_wide_decimal(col: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that products of row counts do not overflow."""
    return as_column(col).cast("decimal(38,0)")


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, discarding the remainder."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide non-negative integers exactly, rounding half up to ``scale`` places; null when ``denominator`` is 0."""
    scale_factor = 10**scale
    divisor = to_wide_decimal(F.nullifzero(denominator))
    return (
        int_divide(
            to_wide_decimal(numerator) * (2 * scale_factor) + divisor, divisor * 2
        )
        / scale_factor
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to two decimal places."""
    return rounded_ratio(to_wide_decimal(numerator) * 100, denominator, 2)


def mean_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Return the mean amount given ``total_cents`` and ``count``, rounded to two decimal places."""
    return from_cents(rounded_ratio(total_cents, count, 0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 when ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
