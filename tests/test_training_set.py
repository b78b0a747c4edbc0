from __future__ import annotations

import numpy as np
import pytest

from paysieve.ml.scaling import Scaler, feature_skew
from paysieve.ml.smote import ClassCounts, generate_synthetic_rows
from paysieve.ml.training_set import TrainingExamples, count_fit_tasks
from paysieve.plans import features
from paysieve.schemas import FEATURES
from tests.support import (
    pairwise_distances,
    to_pandas,
    assert_same_rows,
    column,
    expected_result,
)

FEATURE_COLUMNS = list(FEATURES)


def make_labelled_vectors(spark, legits, frauds):
    return spark.range(legits + frauds).selectExpr(
        "string(id) AS transaction_id",
        f"int(id < {frauds}) AS is_fraud",
        "array(sin(id), cos(3 * id)) AS features",
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    scaler = Scaler.fit(
        spark.createDataFrame([(1.0, 0.1), (3.0, 0.1)] * 3, "a double, b double"),
        ["a", "b"],
    )
    test_df = spark.createDataFrame([(0.1, 1.0), (1.1, 3.0)], "b double, a double")
    assert column(test_df.select(scaler.vector().alias("v")), "v") == [
        [-1.0, 0.0],
        [1.0, 1.0],
    ]


@pytest.mark.parametrize(("rows", "partitions"), [(196, 4), (9992, 3), (9992, 7)])
def test_scaler_detects_constant_columns_regardless_of_partitioning(
    spark, rows, partitions
):
    constants_df = spark.range(rows, numPartitions=partitions).selectExpr(
        "1D AS a", "6D AS b", "499.99D AS c"
    )
    assert Scaler.fit(constants_df, ["a", "b", "c"]) == Scaler(
        ["a", "b", "c"], [1, 6, 499.99], [1, 1, 1]
    )


def test_mean_shift_of_constant_feature_is_unscaled(spark):
    training_df, serving_df = (
        spark.range(9992, numPartitions=4).selectExpr(
            *(f"{value} AS {name}" for name in FEATURES)
        )
        for value in ("499.99D", "499.99D + id % 2")
    )
    skew = to_pandas(feature_skew(training_df, serving_df))
    assert set(skew.train_std) == {0} and skew.mean_shift.tolist() == pytest.approx(
        [0.5] * len(FEATURES)
    )


def test_fit_task_count_scales_with_data_size():
    assert [
        count_fit_tasks(num_examples)
        for num_examples in (10, 154_240, 15_424_000, 10**9)
    ] == [2, 8, 736, 2048]
    assert count_fit_tasks(10**12) > 10**6
    assert count_fit_tasks(154_240, task_bytes=1 << 20) == 30


def test_calibration_holdout_does_not_leak_into_training_rows(training_set):
    train, holdout = (
        to_pandas(split.rows)
        for split in training_set.train.balanced_examples().hold_out(seed=1)
    )
    assert (
        holdout.base_id.isna().all()
        and len(holdout) == training_set.train.real_counts.total // 5
    )
    assert train.base_id.notna().any()
    assert set(holdout.row_id).isdisjoint(
        {*train.row_id, *train.base_id, *train.neighbour_id}
    )
    for split in (train, holdout):
        assert split.groupby("is_fraud").weight.sum().tolist() == pytest.approx(
            [len(split) / 2] * 2
        )


def test_smote_interpolates_between_payment_and_one_of_five_nearest_neighbours(
    spark, small_dir, caplog
):
    caplog.set_level("INFO", "paysieve")
    payments = expected_result(small_dir, "standard_scale").to_pandas()
    frauds = payments.query("is_fraud == 1").set_index("transaction_id")[
        FEATURE_COLUMNS
    ]
    synthetic = to_pandas(features.smote_oversample(spark, small_dir))
    assert sorted(synthetic.synthetic_no) == list(
        range(1, len(payments) - 2 * len(frauds) + 1)
    )
    assert set(synthetic.is_fraud) == {1}
    counts = ClassCounts(len(payments) - len(frauds), len(frauds))
    assert f"before balancing: {counts}; after: {counts.balanced()}" in caplog.text

    points = frauds.to_numpy()
    base_idx = frauds.index.get_indexer(synthetic.base_id)
    neighbour_idx = frauds.index.get_indexer(synthetic.neighbour_id)
    interpolated = points[base_idx] + synthetic[["gap"]].to_numpy() * (
        points[neighbour_idx] - points[base_idx]
    )
    np.testing.assert_allclose(synthetic[FEATURE_COLUMNS], interpolated, atol=1e-9)

    distances = pairwise_distances(points)
    neighbour_ranks = (
        distances[base_idx] < distances[base_idx, neighbour_idx][:, None] - 1e-6
    ).sum(axis=1)
    np.testing.assert_allclose(
        np.bincount(neighbour_ranks) / len(synthetic), [0.2] * 5, atol=0.02
    )
    np.testing.assert_allclose(
        synthetic.gap.quantile([0, 0.25, 0.5, 0.75, 1]),
        [0, 0.25, 0.5, 0.75, 1],
        atol=0.02,
    )
    assert len(set(base_idx)) == len(frauds)


def test_smote_oversamples_minority_class_deterministically(spark):
    df = make_labelled_vectors(spark, legits=8, frauds=50)
    synthetic_df = generate_synthetic_rows(df, ClassCounts.of(df))
    assert column(synthetic_df, "is_fraud") == [0] * 42
    assert_same_rows(
        synthetic_df, generate_synthetic_rows(df.repartition(3), ClassCounts.of(df))
    )


def test_smote_generates_no_rows_for_balanced_classes(spark):
    df = make_labelled_vectors(spark, legits=6, frauds=6)
    assert generate_synthetic_rows(df, ClassCounts.of(df)).isEmpty()


def test_smote_rejects_fewer_than_six_minority_rows(spark):
    df = make_labelled_vectors(spark, legits=50, frauds=5)
    with pytest.raises(ValueError, match="at least 6 minority payments"):
        generate_synthetic_rows(df, ClassCounts.of(df))


def test_training_examples_require_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        TrainingExamples.of(
            make_labelled_vectors(spark, legits=9, frauds=0), ClassCounts(9, 0)
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_training_set_is_balanced_without_test_data_leakage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    dataset = to_pandas(features.build_training_set(spark, data_dir)).set_index(
        "row_id"
    )
    raw = (
        expected_result(data_dir, "feature_matrix")
        .to_pandas()
        .set_index("transaction_id")[FEATURE_COLUMNS]
    )
    train, test, synthetic = (
        dataset[dataset.origin == origin] for origin in ("train", "test", "synthetic")
    )

    assert sorted([*train.index, *test.index]) == sorted(raw.index)
    assert len(test) == -(-len(raw) // 5)
    assert set(synthetic.index) == {f"SYN{i + 1}" for i in range(len(synthetic))}
    assert dataset[dataset.origin != "test"].is_fraud.mean() == 0.5

    raw_train = raw.loc[train.index]
    scaled = (raw - raw_train.mean()) / raw_train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(
        dataset.loc[raw.index, FEATURE_COLUMNS], scaled, atol=1e-9
    )

    assert {*synthetic.base_id, *synthetic.neighbour_id} <= set(
        train[train.is_fraud == 1].index
    )
    base, neighbour = (
        train.loc[ids, FEATURE_COLUMNS].to_numpy()
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    distances = [
        np.linalg.norm(synthetic[FEATURE_COLUMNS].to_numpy() - endpoint, axis=1)
        for endpoint in (base, neighbour)
    ]
    np.testing.assert_allclose(
        sum(distances), np.linalg.norm(base - neighbour, axis=1), atol=1e-9
    )
