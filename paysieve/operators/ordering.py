"""Exact running aggregates, row numbers and ranks that never process a large group in a single task.

A standard window sorts each group in one task. Here a bounded sample of the keys provides *boundaries* that
range-partition every large group into slices of roughly equal size. The window runs per slice, and each slice
is then combined with the carry: the aggregate of the preceding slices in its group. Small groups get no
boundaries and are not split.

The boundaries are literals, so a row's slice depends only on that row and is stable across task retries. They
affect only load balancing: any boundaries give the same result. The input is shuffled once but scanned several
times, so pass a table scan or a materialized DataFrame. Sort order is ascending with nulls first; negate a
numeric key to sort in descending order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.functions.numbers import as_column, flag, has_hash_in
from paysieve.operators.frames import with_columns_computed_once, salt_column
from paysieve.session import get_shuffle_partitions

# Up to this many rows, running a standard window is faster than planning the slices.
MAX_UNSLICED_ROWS = 50_000

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
# Regardless of the shuffle partition count, exceed MIN_SLICES only if each slice still gets MIN_SLICE_ROWS rows.
MIN_SLICES, MIN_SLICE_ROWS = 64, 500
SAMPLES_PER_SLICE = 16

# A row's position relative to the adjacent boundaries (splitters); with the boundary index it forms the slice ID.
# There are therefore at most three slices per boundary, which limits the size of every per-slice table.
_AFTER_SPLITTER, _BEFORE_SPLITTER, _ON_SPLITTER = _PLACES = range(3)

SortKeys = Sequence[Column | str]


class RunningAggregate(NamedTuple):
    """A value to accumulate, its aggregate function, and a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate of the value over ``window``."""
        return self.aggregate(self.value).over(window)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum, which is 0 when there are no non-null values."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def running_count() -> RunningAggregate:
    """Return a running row count."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum, which is null when there are no non-null values."""
    return RunningAggregate(as_column(value), F.max, F.greatest)


def nulls_last(name: str) -> list[Column]:
    """Return sort keys that order a column ascending with nulls last."""
    return [F.isnull(name), F.col(name)]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    *,
    order_by: SortKeys,
    group_by: Sequence[str] = (),
    strictly_earlier: bool = False,
    always_slice: bool = False,
    known_rows: int | None = None,
) -> DataFrame:
    """Add ``aggregates`` computed over each group's rows up to and including the current row and its ties.

    ``strictly_earlier`` excludes the current row and its ties, and requires ``order_by`` to be a single non-null
    integer column. ``always_slice`` forces the sliced code path even for small inputs. Pass ``known_rows`` to
    skip the scan that counts the rows; it is used only to size the slices.
    """
    frame_end = -1 if strictly_earlier else Window.currentRow
    running_window = Window.orderBy(*order_by).rangeBetween(
        Window.unboundedPreceding, frame_end
    )
    rows = df.count() if known_rows is None else known_rows
    if rows <= (0 if always_slice else MAX_UNSLICED_ROWS):
        group_window = running_window.partitionBy(*group_by)
        return df.withColumns(
            {
                name: agg.combine(F.lit(None), agg.over(group_window))
                for name, agg in aggregates.items()
            }
        )

    # Rows equal to a boundary all tie, so the carry is their full result and they can be salted safely.
    sliced_df = _with_slice_id(df, rows, group_by, order_by)
    on_boundary = F.col("_slice") % len(_PLACES) == _ON_SPLITTER
    salted_df = sliced_df.withColumn(
        "_salt", F.when(on_boundary, salt_column(MAX_SLICES, *df.columns))
    )
    slice_window = running_window.partitionBy(*group_by, "_slice", "_salt")
    inclusive_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)

    slice_aggs = []
    carry_cols = []
    local_cols = {}
    result_cols = []
    for name, agg in aggregates.items():
        slice_aggs.append(agg.aggregate(agg.value).alias(f"_own_{name}"))
        cross_slice_agg = agg.aggregate(F.col(f"_own_{name}"))
        carry = cross_slice_agg.over(preceding_window)
        if not strictly_earlier:
            carry = F.when(
                on_boundary, cross_slice_agg.over(inclusive_window)
            ).otherwise(carry)
        carry_cols.append(carry.alias(f"_carry_{name}"))
        local_cols[f"_local_{name}"] = F.when(on_boundary, None).otherwise(
            agg.over(slice_window)
        )
        result_cols.append(
            agg.combine(F.col(f"_carry_{name}"), F.col(f"_local_{name}")).alias(name)
        )

    carry_df = (
        sliced_df.filter("_slice IS NOT NULL")
        .groupBy(*group_by, "_slice")
        .agg(*slice_aggs)
        .select("_slice", *carry_cols)
    )
    return (
        salted_df.withColumns(local_cols)
        .join(F.broadcast(carry_df), "_slice", "left")
        .select(*df.columns, *result_cols)
    )


def with_row_number(
    df: DataFrame, name: str, *, order_by: SortKeys, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group; ``order_by`` must be unique within a group."""
    return with_running_aggregates(
        df, {name: running_count()}, order_by=order_by, group_by=group_by
    )


def with_rank(df: DataFrame, name: str, *, order_by: Column | str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a smaller integer ``order_by``; ties share a rank."""
    counts_df = with_running_aggregates(
        df, {name: running_count()}, order_by=[order_by], strictly_earlier=True
    )
    return counts_df.withColumn(name, F.col(name) + 1)


def select_by_row_number(
    df: DataFrame,
    row_numbers: Sequence[int],
    *,
    order_by: SortKeys,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose :func:`with_row_number` value is in ``row_numbers``, sorting only their slices."""
    rows = df.count()
    if rows <= MAX_UNSLICED_ROWS:
        candidates_df = df.withColumn("_before", F.lit(0))
    else:
        sliced_df = _with_slice_id(df, rows, group_by, order_by)
        slice_sizes = (
            sliced_df.filter("_slice IS NOT NULL").groupBy(*group_by, "_slice").count()
        )
        slice_offset = F.sum("count").over(
            Window.partitionBy(*group_by).orderBy("_slice")
        ) - F.col("count")
        contains_target = " OR ".join(
            f"{row_number} - _before BETWEEN 1 AND count" for row_number in row_numbers
        )
        target_slices = (
            slice_sizes.withColumn("_before", slice_offset)
            .filter(contains_target)
            .select("_slice", "_before")
        )
        candidates_df = sliced_df.join(
            F.broadcast(target_slices), "_slice", "left"
        ).filter("_slice IS NULL OR _before IS NOT NULL")
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_by, "_before").orderBy(*order_by)
    )
    numbered_df = candidates_df.withColumn(
        "_number", F.zeroifnull("_before") + local_row_number
    )
    return numbered_df.filter(F.col("_number").isin(list(row_numbers))).select(
        *df.columns
    )


def _key_struct(columns: SortKeys) -> Column:
    return F.struct(
        *(
            as_column(column).alias(f"k{position}")
            for position, column in enumerate(columns)
        )
    )


def _with_slice_id(
    df: DataFrame, rows: int, group_by: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Add a ``_slice`` ID that increases within a split group, is unique across groups and is null if unsplit."""
    slice_limit = max(MIN_SLICES, rows // MIN_SLICE_ROWS)
    num_slices = min(
        MAX_SLICES,
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        slice_limit,
    )
    key = F.struct(
        _key_struct(group_by or [F.lit(0)]).alias("group"),
        _key_struct(order_by).alias("order"),
    )
    keyed_df = df.withColumn("_key", key)
    boundaries, group_hashes = _compute_slice_boundaries(
        keyed_df.select("_key").sample(
            min(1.0, num_slices * SAMPLES_PER_SLICE / rows), 0
        )
    )

    def get_boundary(json_keys: list[str], index: Column) -> Column:
        json_array = F.lit(f"[{','.join(json_keys)}]")
        return F.get(
            F.from_json(json_array, ArrayType(keyed_df.schema["_key"].dataType)), index
        )

    # Binary search for the number of boundaries below the key, skipping groups that have none. Each step is a
    # separate column so that it gets compiled, and embeds only the boundaries reachable at that step.
    key, num_below = F.col("_key"), F.col("_below")
    search_df = keyed_df.withColumn(
        "_below", F.when(has_hash_in("_key.group", group_hashes), 0)
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        pivot = get_boundary(boundaries[2**bit - 1 :: 2 ** (bit + 1)], num_below)
        search_df = search_df.withColumn(
            "_below", F.shiftleft(num_below, 1).bitwiseOR(flag(pivot < key))
        )

    search_df = search_df.withColumn("_following", get_boundary(boundaries, num_below))
    relative_position = (
        F.when(F.col("_following") == key, _ON_SPLITTER)
        .when(F.col("_following.group") == key["group"], _BEFORE_SPLITTER)
        .when(
            get_boundary(boundaries, num_below - 1)["group"] == key["group"],
            _AFTER_SPLITTER,
        )
    )
    return with_columns_computed_once(
        search_df, {"_slice": num_below * len(_PLACES) + relative_position}
    ).select(*df.columns, "_slice")


def _compute_slice_boundaries(sampled_keys: DataFrame) -> tuple[list[str], list[int]]:
    """Return evenly spaced keys from the large groups, sorted and JSON-encoded, and the hash of each key's group."""
    sample = F.col("sample")
    step = SAMPLES_PER_SLICE
    key_type = sampled_keys.schema["_key"].dataType
    boundaries = F.filter(
        sample,
        lambda key, i: (i % step == 0)
        & (F.get(sample, i - step)["group"] == key["group"]),
    )
    # JSON encoding alters strings that are not valid UTF-8, so round-trip the keys before sorting them.
    round_tripped_key = F.from_json(F.to_json("_key"), key_type, {"mode": "FAILFAST"})
    return (
        sampled_keys.agg(
            F.sort_array(F.collect_list(round_tripped_key)).alias("sample")
        )
        .select(
            F.transform(boundaries, lambda key: F.to_json(key)),
            F.transform(boundaries, lambda key: F.xxhash64(key.group)),
        )
        .first()
    )
