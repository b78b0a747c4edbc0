"""Tests for large-scale random forest training, which matches MLlib using one binned table instead of cached copies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from paysieve.ml import binned_trees, forest
from paysieve.ml.forest import ForestModel
from paysieve.ml.smote import ClassCounts
from paysieve.ml.training_set import TrainingExamples
from tests.support import to_pandas, assert_same_rows, auc


def make_noisy_grid(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id", *(f"double(pmod(hash(id, {n}), {n})) AS x{n}" for n in (29, 13, 3))
    )
    df = df.selectExpr(
        "string(id) AS row_id",
        "int(pmod(hash(id), 400) < x29 * x13 + 20 * x3) AS is_fraud",
        "array(x29, x13, x3, 7D) AS features",
    )
    return TrainingExamples.of(df, ClassCounts.of(df))


def test_large_training_set_is_fitted_without_mllib_forest(spark, monkeypatch):
    monkeypatch.delattr(forest, "RandomForestClassifier")
    model = ForestModel.fit(
        make_noisy_grid(spark, 260_000), trees=30, max_depth=4, features_per_split=2
    )
    gains = to_pandas(model.nodes).groupby("tree").gain.sum()
    assert gains.index.tolist() == list(range(30)) and gains.is_unique
    scored = to_pandas(model.predict(make_noisy_grid(spark, 2000).rows))
    true_scores = [x29 * x13 + 20 * x3 for x29, x13, x3, _ in scored.features]
    assert (
        auc(scored.is_fraud, scored.fraud_probability)
        > auc(scored.is_fraud, true_scores) - 0.02
    )
    assert model.importances(["a", "b", "c", "constant"]).collect()[-1] == (
        "constant",
        0,
        4,
    )


def test_tree_without_bootstrap_matches_mllib_across_tasks_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(binned_trees, "TASK_ROWS", 700)
    monkeypatch.setattr(binned_trees, "BLOCK_ROWS", 200)
    examples = make_noisy_grid(spark, 6000)
    binned_model = ForestModel(
        binned_trees.train_trees(examples, 1, 7, 40, 4, seed=1, bootstrap=False)
    )
    mllib_model = DecisionTreeClassifier(
        weightCol="weight", maxDepth=7, minInstancesPerNode=40
    ).fit(examples.for_mllib())
    assert binned_model.nodes.count() == mllib_model.numNodes > 20
    scored = to_pandas(binned_model.predict(examples.rows))[:300]
    expected = [
        mllib_model.predictProbability(Vectors.dense(vector))[1]
        for vector in scored.features
    ]
    np.testing.assert_allclose(scored.fraud_probability, expected)
    importances = (
        to_pandas(binned_model.importances("abcd")).sort_values("feature").importance
    )
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), atol=1e-5
    )


def test_training_is_deterministic_regardless_of_partitioning(spark):
    examples = make_noisy_grid(spark, 3000)
    first, second = (
        binned_trees.train_trees(
            TrainingExamples(examples.rows.repartition(n_partitions), examples.counts),
            3,
            3,
            4,
            2,
            seed=5,
        )
        for n_partitions in (1, 5)
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("copies", [1, 5, 31, 32, 10**6])
def test_bootstrap_counts_of_deduplicated_rows_follow_poisson_distribution(copies):
    quantiles = binned_trees.poisson_quantiles()
    rng = np.random.default_rng(0)
    counts = binned_trees.bootstrap_counts(np.full(200_000, copies), quantiles, rng)
    assert [counts.mean(), counts.var()] == pytest.approx([copies, copies], rel=0.02)
    assert (counts == 0).mean() == pytest.approx(np.exp(-copies), abs=0.005)
