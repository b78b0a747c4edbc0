"""Test sliced windows, order statistics and lookback counts against reference results."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysieve.operators import quantiles
from paysieve.operators.lookback import LookbackWindow, with_lookback_counts
from paysieve.operators.ordering import (
    nulls_last,
    select_by_row_number,
    running_max,
    running_sum,
    with_rank,
    with_row_number,
    with_running_aggregates,
)
from paysieve.operators.quantiles import OrderStatistics
from tests.support import assert_same_rows, largest_partition_share


def make_skewed_rows(spark, num_rows):
    """Build a skewed DataFrame in which a third of the rows share the same key and time.

    The data also includes a null key and many low-frequency keys.
    """
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 997) END AS key",
        "IF(id % 6 IN (0, 2), 500L, pmod(xxhash64(id), 1000)) AS at",
        "IF(id % 11 = 0, NULL, id % 7 - 3) AS weight",
        "IF(id % 13 = 0, NULL, concat(chr(65 + id % 150), id % 5)) AS name",
    )


@pytest.mark.parametrize("count", [0, 300, 6000])
@pytest.mark.parametrize("group_by", [[], ["key"]])
@pytest.mark.parametrize("strictly_earlier", [False, True])
def test_running_aggregates_match_native_window(
    spark, count, group_by, strictly_earlier
):
    df = make_skewed_rows(spark, count)
    window = (
        Window.partitionBy(*group_by)
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -int(strictly_earlier))
    )
    expected_df = df.withColumns(
        {
            "sum": F.zeroifnull(F.sum("weight").over(window)),
            "max": F.max("id").over(window),
        }
    )
    aggregates = {"sum": running_sum("weight"), "max": running_max("id")}
    actual_df = with_running_aggregates(
        df,
        aggregates,
        group_by=group_by,
        order_by=["at"],
        strictly_earlier=strictly_earlier,
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("known_rows", [0, 3000, 60_000])
def test_incorrect_row_count_hint_does_not_affect_running_aggregates(spark, known_rows):
    df = make_skewed_rows(spark, 6000)
    expected_df = df.withColumn(
        "max", F.max("id").over(Window.partitionBy("key").orderBy("at"))
    )
    actual_df = with_running_aggregates(
        df,
        {"max": running_max("id")},
        group_by=["key"],
        order_by=["at"],
        known_rows=known_rows,
    )
    assert_same_rows(actual_df, expected_df)


def test_row_number_supports_mixed_sort_directions(spark):
    df = make_skewed_rows(spark, 6000)
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("at"), F.asc_nulls_last("name"), "id")
    )
    actual_df = with_row_number(
        df, "n", group_by=["key"], order_by=[-F.col("at"), *nulls_last("name"), "id"]
    )
    assert_same_rows(actual_df, df.withColumn("n", expected_row_number.cast("long")))


@pytest.mark.parametrize("count", [300, 6000])
def test_select_by_row_number_handles_sliced_and_unsliced_groups(spark, count):
    df = make_skewed_rows(spark, count)
    row_numbers = [1, 2, 100, 101, count // 2, count]
    numbered_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    )
    actual_df = select_by_row_number(
        df, row_numbers, group_by=["key"], order_by=["at", "id"]
    )
    assert_same_rows(
        actual_df, numbered_df.filter(F.col("n").isin(row_numbers)).drop("n")
    )


def test_ties_share_a_rank(spark):
    df = make_skewed_rows(spark, 6000)
    expected_rank = F.rank().over(Window.orderBy("at")).cast("long")
    assert_same_rows(
        with_rank(df, "rank", order_by="at"), df.withColumn("rank", expected_rank)
    )


@pytest.mark.usefixtures("wide_shuffles")
def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark):
    totals_df = with_running_aggregates(
        make_skewed_rows(spark, 60_000),
        {"sum": running_sum("weight")},
        group_by=["key"],
        order_by=["at"],
    )
    assert largest_partition_share(totals_df) < 0.08


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(st.integers(-3, 3), st.integers(-(2**50), 2**50)),
        min_size=1,
        max_size=400,
    )
)
def test_quantile_interpolation_matches_numpy(spark, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value long")
    probabilities = [Fraction(quarter, 4) for quarter in range(5)]
    actual = OrderStatistics(df, ["value"]).quantiles(probabilities)["value"]
    assert [float(quantile) for quantile in actual] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15
    )


def test_order_statistics_are_exact_over_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", 20)
    df = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, 7L, xxhash64(id) % 1000000) AS value"
    )
    sorted_values = np.sort(df.toArrow()["value"].to_numpy())
    positions = [0, 1, 12_345, 66_000, 100_000, 134_000, 199_998, 199_999]
    actual = OrderStatistics(df, ["value"]).values_at(
        ("value", position) for position in positions
    )
    assert actual == {
        ("value", position): sorted_values[position] for position in positions
    }


def test_lookback_bounds_are_exact_to_the_microsecond(spark):
    hour_micros = 3_600_000_000
    offsets = [
        ("a", 0),
        ("a", 0),
        ("a", hour_micros),
        ("a", hour_micros + 1),
        ("b", hour_micros),
        (None, 0),
        (None, 1),
    ]
    start = datetime(2025, 1, 1)
    events_df = spark.createDataFrame(
        [
            (event_id, key, start + timedelta(microseconds=offset))
            for event_id, (key, offset) in enumerate(offsets)
        ],
        "id int, key string, time timestamp_ntz",
    )
    match_all = F.lit(True)
    lookbacks = {
        "through": LookbackWindow(match_all, hour_micros, includes_present=True),
        "before": LookbackWindow(match_all, hour_micros),
        "ever": LookbackWindow(match_all, None),
    }
    counts_df = (
        with_lookback_counts(events_df, "key", "time", lookbacks)
        .orderBy("id")
        .select(*lookbacks)
    )
    assert counts_df.collect() == [
        (2, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (2, 1, 3),
        (1, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
    ]
