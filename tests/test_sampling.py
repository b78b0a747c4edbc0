from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysieve.operators import sampling
from paysieve.operators.sampling import (
    balanced_sample,
    stratified_folds,
    stratified_split,
)
from paysieve.plans import features
from tests.support import to_pandas, column


def make_labelled_rows(spark, num_rows, num_frauds):
    return spark.range(num_rows).selectExpr(
        "format_string('T%06d', id) AS key", f"int(id < {num_frauds}) AS label"
    )


def held_out(df, **options):
    return set(
        df.where(
            stratified_split(df, "key", "label", **options).side == "test"
        ).collect()
    )


@pytest.mark.parametrize(
    ("rows", "frauds", "test_frauds", "test_legits"),
    [
        (0, 0, 0, 0),
        (1, 1, 1, 0),
        (4, 2, 1, 0),
        (11, 0, 0, 3),
        (100, 2, 0, 20),
        (20_001, 703, 141, 3860),
    ],
)
def test_split_has_exact_class_counts(spark, rows, frauds, test_frauds, test_legits):
    labels = [row.label for row in held_out(make_labelled_rows(spark, rows, frauds))]
    assert (labels.count(1), labels.count(0)) == (test_frauds, test_legits)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = make_labelled_rows(spark, 5000, 200)
    assert held_out(df) == held_out(df.orderBy(F.desc("key")).repartition(3))
    assert len(held_out(df) & held_out(df, seed=1)) < 300


def test_split_stays_exact_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAW_BITS", 3)
    labels = [row.label for row in held_out(make_labelled_rows(spark, 1000, 100))]
    assert (labels.count(1), labels.count(0)) == (20, 180)


def test_split_is_independent_of_scan_count(spark, monkeypatch):
    df = make_labelled_rows(spark, 5000, 200)
    two_scan_result = held_out(df)
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 2)
    monkeypatch.setattr(sampling, "MAX_FETCHED_ROWS", 20)
    assert held_out(df) == two_scan_result


def test_payment_split_is_uniform_across_transaction_ids(spark, small_dir):
    split_pdf = to_pandas(features.stratified_split(spark, small_dir)).sort_values(
        "transaction_id"
    )
    is_test = split_pdf.split == "test"
    assert (
        is_test.groupby(split_pdf.is_fraud)
        .transform("sum")
        .equals(split_pdf.class_test_rows)
    )
    assert is_test[: len(split_pdf) // 2].mean() == pytest.approx(0.2, abs=0.02)


def test_folds_differ_by_at_most_one_row_per_class(spark):
    df = make_labelled_rows(spark, 1000, 32)
    fold_sizes_df = df.groupBy("label", stratified_folds(df, "key", "label", 3)).count()
    assert sorted(column(fold_sizes_df, "count")) == [10, 11, 11, 322, 323, 323]


def test_balanced_sample_does_not_compensate_for_minority_class_shortfall(spark):
    df = make_labelled_rows(spark, 3000, 30)
    sample = balanced_sample(df, "key", "label", 100).collect()
    labels = [row.label for row in sample]
    assert [row.sample_no for row in sample] == list(range(1, 81))
    assert (labels.count(1), len({row.key for row in sample})) == (30, 80)
    assert 5 < sum(labels[:40]) < 25
    assert sample == balanced_sample(df.repartition(5), "key", "label", 100).collect()
