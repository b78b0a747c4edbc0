"""Test disk usage and cleanup of scratch and shuffle files during training and scoring."""

from __future__ import annotations

import json
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from paysieve.jobs import chain
from paysieve.ml import forest, training_set
from paysieve.ml.logistic import LogisticModel
from paysieve.schemas import FEATURES, LOGISTIC
from paysieve.session import SHUFFLE_CLEANUP_SETTING, releasing_shuffles, scratch_root
from paysieve.sources.payment_dataset import to_dataset, read_dataset
from paysieve.sources.store import CommitLog
from tests.support import assert_same_rows, column, make_df, make_payment

FIXED_MODEL = LogisticModel([1.0] * len(FEATURES), 0.0)


def list_scratch_files(spark):
    return {
        path
        for path in Path(urlparse(scratch_root(spark)).path).rglob("part-*")
        if path.is_file()
    }


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def wait_for_shuffle_cleanup(spark, baseline_files):
    """Wait up to five seconds for Spark's asynchronous shuffle cleanup and return any new files that remain."""
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


@pytest.fixture(autouse=True)
def few_examples_count_as_many(monkeypatch):
    monkeypatch.setattr(training_set, "MAX_ORDERED_EXAMPLES", 0)
    monkeypatch.setattr(forest, "MAX_CACHED_EXAMPLES", 0)


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        make_payment(n, amount=10.0 + n + 90 * (n % 5 == 0), is_fraud=int(n % 5 == 0))
        for n in range(200)
    ]
    return make_df(spark, "payments", rows)


@pytest.fixture(scope="module")
def train(ledger):
    return training_set.TrainingSet.of(ledger).train


def test_large_training_set_is_staged_as_parquet_and_fits_same_forest(spark, train):
    ordered = train.balanced_examples()
    scratch_before = list_scratch_files(spark)
    shuffle_before = list_shuffle_files(spark)
    with train.staged_examples() as staged:
        assert {path.suffix for path in list_scratch_files(spark) - scratch_before} == {
            ".parquet"
        }
        model = forest.ForestModel.fit(staged, trees=2, max_depth=2)
        assert not wait_for_shuffle_cleanup(spark, shuffle_before)
        assert sorted(staged.rows.collect()) == sorted(ordered.rows.collect())
    assert_same_rows(
        model.nodes, forest.ForestModel.fit(ordered, trees=2, max_depth=2).nodes
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_pipeline_keeps_one_compressed_copy_of_dataset(spark, ledger, tmp_path):
    scratch_before = list_scratch_files(spark)
    chain.run_train_score_review(
        ledger, str(tmp_path), {LOGISTIC: lambda _: FIXED_MODEL}
    )
    assert {path.suffix for path in (tmp_path / "dataset").rglob("part-*")} == {".gz"}
    assert not [
        path
        for path in list_scratch_files(spark) - scratch_before
        if path.parents[1].name.startswith("dataset")
    ]
    assert_same_rows(
        read_dataset(spark, CommitLog(spark, f"{tmp_path}/dataset").latest().path),
        to_dataset(ledger),
    )
