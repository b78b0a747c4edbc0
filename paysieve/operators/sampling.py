"""Deterministic, exact-size stratified sampling of a table with a binary label.

Each row's sort key is a hash of the seed and its unique id, so results do not depend on row order, partitioning
or task retries. Splits, folds and samples are defined by thresholds on that hash, which makes them plain column
expressions that need no shuffle of the rows. The hash is uniform, so a histogram of hash prefixes, refined only
in the ranges that contain a boundary, finds a threshold in two or three scans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import flag
from paysieve.operators.ordering import with_row_number
from paysieve.session import materialize

SEED = 42
CLASSES = (0, 1)
DRAW_BITS = 53
# Each scan resolves this many more leading bits of a threshold, until the matching rows are few enough to collect.
BITS_PER_SCAN = 12
MAX_FETCHED_ROWS = 10_000


def seeded_hash(key: Column | str, seed: int, purpose: str) -> Column:
    """Hash ``key`` to a uniform integer below ``2**DRAW_BITS``; each ``purpose`` salts an independent hash."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose}:{seed}"), key), 64 - DRAW_BITS
    )


def uniform(key: Column | str, seed: int, purpose: str) -> Column:
    """Hash ``key`` to a uniform double in [0, 1)."""
    return seeded_hash(key, seed, purpose) / float(1 << DRAW_BITS)


class _HashRange(NamedTuple):
    """The rows of one class whose hashes start with ``prefix``, and the offset of a boundary within them."""

    label: int
    prefix: int
    rows: int
    before_cut: int

    def narrowed(self, counts: Sequence[tuple[int, int, int]], bits: int) -> _HashRange:
        """Return the subrange containing the boundary, given sorted counts by class and a prefix ``bits`` longer."""
        offset = self.before_cut
        for label, prefix, row_count in counts:
            if (label, prefix >> bits) == self[:2]:
                if offset < row_count:
                    return _HashRange(label, prefix, row_count, offset)
                offset -= row_count
        raise RuntimeError("The rows changed between two scans.")


class _StratifiedShuffle:
    """A seeded random ordering of each class's rows that can be split at exact positions."""

    def __init__(
        self, df: DataFrame, key: str, label: str, seed: int, purpose: str
    ) -> None:
        self._label = F.col(label)
        self._seed = seed
        self._purpose = purpose
        row_hash = seeded_hash(key, seed, purpose).alias("luck")
        self._rows = df.filter(self._label.isin(*CLASSES)).select(
            self._label.alias("label"), row_hash, F.col(key)
        )
        self._shift = max(0, DRAW_BITS - BITS_PER_SCAN)
        self._counts = self._count(self._rows, self._shift)
        self.sizes = {
            cls: sum(count for label, _, count in self._counts if label == cls)
            for cls in CLASSES
        }

    def parts(
        self, boundaries: Mapping[int, Sequence[int]]
    ) -> Callable[[Column], Column]:
        """Return a function mapping ids to bucket indexes within their class; boundary ``n`` follows ``n`` rows."""
        first_rows = self._rows_at(
            [
                (cls, pos)
                for cls in CLASSES
                for pos in boundaries[cls]
                if pos < self.sizes[cls]
            ]
        )

        def assign_bucket(key: Column) -> Column:
            row_hash = seeded_hash(key, self._seed, self._purpose)
            past_boundary = (
                (self._label == label)
                & (
                    (row_hash > first_hash)
                    | ((row_hash == first_hash) & (key >= first_key))
                )
                for label, first_hash, first_key in first_rows
            )
            return sum(map(flag, past_boundary), F.lit(0))

        return assign_bucket

    def _rows_at(self, positions: Sequence[tuple[int, int]]) -> list[tuple]:
        """Return ``(label, hash, id)`` for each ``(label, position)``, breaking hash ties by id."""
        shift = self._shift
        full_ranges = (
            _HashRange(cls, 0, self.sizes[cls], position) for cls, position in positions
        )
        ranges = [r.narrowed(self._counts, DRAW_BITS - shift) for r in full_ranges]
        while shift and any(r.rows > MAX_FETCHED_ROWS for r in ranges):
            bits = min(shift, BITS_PER_SCAN)
            counts = self._count(self._within(ranges, shift), shift - bits)
            ranges, shift = [r.narrowed(counts, bits) for r in ranges], shift - bits
        rows = (
            sorted(map(tuple, self._within(ranges, shift).collect())) if ranges else []
        )
        return [
            [row for row in rows if (row[0], row[1] >> shift) == r[:2]][r.before_cut]
            for r in ranges
        ]

    def _within(self, ranges: Sequence[_HashRange], shift: int) -> DataFrame:
        predicates = (
            f"(label = {r.label} AND shiftright(luck, {shift}) = {r.prefix})"
            for r in ranges
        )
        return self._rows.filter(" OR ".join(predicates))

    @staticmethod
    def _count(rows: DataFrame, shift: int) -> list[tuple[int, int, int]]:
        return sorted(
            zip(
                *rows.groupBy("label", F.shiftright("luck", shift))
                .count()
                .toArrow()
                .to_pydict()
                .values()
            )
        )


@dataclass(frozen=True)
class TrainTestSplit:
    """A stratified train/test split.

    ``side`` assigns each row to "train" or "test", ``side_of`` gives the assignment of another id in the row's
    class, and ``test_rows`` holds the test row count per class.
    """

    side: Column
    side_of: Callable[[Column], Column]
    test_rows: dict[int, int]


def stratified_split(
    df: DataFrame, key: str, label: str, test_percent: int = 20, seed: int = SEED
) -> TrainTestSplit:
    """Hold out ``test_percent`` of the rows, rounded up, preserving the class proportions."""
    shuffled = _StratifiedShuffle(df, key, label, seed, "split")
    total_rows = sum(shuffled.sizes.values())
    test_size = -(-total_rows * test_percent // 100)
    test_positives = (
        (2 * test_size * shuffled.sizes[1] + total_rows) // (2 * total_rows)
        if total_rows
        else 0
    )
    test_counts = {0: test_size - test_positives, 1: test_positives}
    assign_bucket = shuffled.parts({cls: [count] for cls, count in test_counts.items()})

    def assign_split(ids: Column) -> Column:
        return F.when(assign_bucket(ids) == 0, "test").otherwise("train")

    return TrainTestSplit(assign_split(F.col(key)), assign_split, test_counts)


def stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int = SEED
) -> Column:
    """Return each row's zero-based fold index; a class's row counts differ by at most one between folds."""
    shuffled = _StratifiedShuffle(df, key, label, seed, "folds")
    boundaries = {
        cls: [size * i // num_folds for i in range(1, num_folds)]
        for cls, size in shuffled.sizes.items()
    }
    return shuffled.parts(boundaries)(F.col(key))


def sample_rows(
    df: DataFrame, key: str, size: int, total_rows: int, seed: int = SEED
) -> DataFrame:
    """Take a small sample in one scan: the ``size`` rows with the lowest hashes among the ``total_rows`` in ``df``.

    Rows whose hash is more than ten standard deviations above the expected threshold have a negligible chance of
    selection and are filtered out during the scan. Otherwise every task would send ``size`` rows to the final task.
    """
    random_value = uniform(key, seed, "sample")
    threshold = (size + 10 * math.sqrt(size) + 100) / max(total_rows, 1)
    return df.filter(random_value < threshold).orderBy(random_value, key).limit(size)


def balanced_sample(
    df: DataFrame, key: str, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size // 2`` rows per class, or all rows of a smaller class, shuffled and numbered as ``sample_no``."""
    assign_bucket = _StratifiedShuffle(df, key, label, seed, "sample").parts(
        dict.fromkeys(CLASSES, [size // 2])
    )
    sampled = materialize(
        df.filter(F.col(label).isin(*CLASSES) & (assign_bucket(F.col(key)) == 0))
    )
    numbered = with_row_number(
        sampled, "sample_no", order_by=[seeded_hash(key, seed, "shuffle"), key]
    )
    return numbered.select("sample_no", *df.columns)
