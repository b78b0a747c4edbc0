"""Exact order statistics and quantiles of integer columns, without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task. Instead, a quantile sketch with bounded
rank error gives a value range containing each target position; the next scan counts the rows below that range
and examines only those inside it. Each scan narrows the range by a factor of about 70, until it is small enough
to collect. The sketch stores doubles, so values other than outliers must be below 2**53 in magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

SKETCH_ACCURACY = 1000
SKETCH_STEPS = 200
MAX_LISTED_VALUES = 20_000


class _ValueRange(NamedTuple):
    """An open interval of a column's values; ``listed`` is true if there are few enough values to collect."""

    column: str
    low: int = -(2**63)
    high: int = 2**63 - 1
    listed: bool = False

    def summary(self) -> str:
        """Return a SQL aggregate that counts the rows below, on and between the bounds.

        Its ``ladder`` field holds the sorted values between the bounds if ``listed`` is true, and otherwise
        their exact minimum, approximate quantiles and exact maximum.
        """
        value = f"`{self.column}`"
        low = f"{self.low}L"
        high = f"{self.high}L"
        value_in_range = f"IF({value} > {low} AND {value} < {high}, {value}, NULL)"
        if self.listed:
            sorted_values = f"sort_array(collect_list({value_in_range}))"
        else:
            probabilities = [step / SKETCH_STEPS for step in range(1, SKETCH_STEPS)]
            approx_quantiles = f"percentile_approx({value_in_range}, from_json('{probabilities}', 'array<double>'), {SKETCH_ACCURACY})"
            sorted_values = f"concat(array(min({value_in_range})), {approx_quantiles}, array(max({value_in_range})))"
        return (
            f"struct(count_if({value} < {low}) AS below, count_if({value} = {low}) AS on_low,"
            f" count({value_in_range}) AS inside, count_if({value} = {high}) AS on_high, {sorted_values} AS ladder)"
        )

    def narrowed(self, summary: Row, offset: int) -> _ValueRange:
        """Return a narrower range guaranteed to contain, or be bounded by, the value at ``offset`` in this one."""
        rank_error = 2 / SKETCH_ACCURACY + 1 / summary.inside
        low_index = math.floor((offset / summary.inside - rank_error) * SKETCH_STEPS)
        high_index = math.ceil(
            ((offset + 1) / summary.inside + rank_error) * SKETCH_STEPS
        )
        max_rows = (
            (high_index - low_index) / SKETCH_STEPS + 2 * rank_error
        ) * summary.inside
        return _ValueRange(
            self.column,
            summary.ladder[low_index] if low_index >= 0 else self.low,
            summary.ladder[high_index] if high_index < SKETCH_STEPS else self.high,
            max_rows <= MAX_LISTED_VALUES,
        )


class OrderStatistics:
    """Finds the values at given zero-based positions in the sorted, non-null values of each column.

    ``df`` is scanned several times, so pass a table scan or a materialized DataFrame.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]) -> None:
        self._frame = df
        self._whole = self._summarize(_ValueRange(column) for column in columns)
        self.counts: dict[str, int] = {
            value_range.column: summary.inside
            for value_range, summary in self._whole.items()
        }

    def values_at(
        self, targets: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], int]:
        """Return the value at each ``(column, position)``, sharing scans across all targets."""
        pending = {
            (column, position): _ValueRange(column) for column, position in targets
        }
        summaries, values = self._whole, {}
        while pending:
            unresolved = {}
            for target, value_range in pending.items():
                summary = summaries[value_range]
                offset = target[1] - summary.below - summary.on_low
                if not -summary.on_low <= offset < summary.inside + summary.on_high:
                    raise ValueError(
                        f"Position {target} does not lie in {value_range}."
                    )
                if offset < 0:
                    values[target] = value_range.low
                elif offset >= summary.inside:
                    values[target] = value_range.high
                elif value_range.listed or offset == 0:
                    values[target] = summary.ladder[offset]
                elif offset == summary.inside - 1:
                    values[target] = summary.ladder[-1]
                else:
                    unresolved[target] = value_range.narrowed(summary, offset)
            pending = unresolved
            summaries = self._summarize(unresolved.values())
        return values

    def quantiles(self, probabilities: Sequence[Fraction]) -> dict[str, list[Fraction]]:
        """Return the quantiles of each non-empty column, linearly interpolated at position ``(n - 1) * p``."""
        positions = {
            column: [(count - 1) * p for p in probabilities]
            for column, count in self.counts.items()
            if count
        }
        values = self.values_at(
            (column, round_fn(position))
            for column in positions
            for position in positions[column]
            for round_fn in (math.floor, math.ceil)
        )

        def interpolate(column: str, position: Fraction) -> Fraction:
            lower = values[column, math.floor(position)]
            upper = values[column, math.ceil(position)]
            return lower + (upper - lower) * (position % 1)

        return {
            column: [interpolate(column, position) for position in positions[column]]
            for column in positions
        }

    def _summarize(self, value_ranges: Iterable[_ValueRange]) -> dict[_ValueRange, Row]:
        unique_ranges = list(dict.fromkeys(value_ranges))
        if not unique_ranges:
            return {}
        return dict(
            zip(
                unique_ranges,
                self._frame.selectExpr(
                    *(value_range.summary() for value_range in unique_ranges)
                ).first(),
            )
        )
