from __future__ import annotations

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from paysieve.ml.forest import ForestModel, cluster_similar_rows, count_subforest_tasks
from paysieve.ml.hinge import FINAL_SMOOTHING, fit_hinge
from paysieve.ml.kernel_svm import MAX_PASSES, KernelSvmModel
from paysieve.ml.logistic import LogisticModel
from paysieve.ml.smote import ClassCounts
from paysieve.ml.training_set import TrainingExamples, count_fit_tasks
from tests.support import to_pandas, assert_same_rows, column


@pytest.fixture(scope="module")
def rings(spark):
    """Training examples forming two concentric rings, which are not linearly separable."""
    df = spark.range(1200).selectExpr(
        "string(id) AS row_id",
        "int(id % 2) AS is_fraud",
        "array((1 + id % 2 + sin(7 * id) / 5) * cos(id), (1 + id % 2 + sin(7 * id) / 5) * sin(id)) AS features",
    )
    return TrainingExamples.of(df, ClassCounts(600, 600))


def test_kernel_svm_separates_nonlinear_classes(rings):
    linear_pdf = to_pandas(LogisticModel.fit(rings).predict(rings.rows))
    kernel_pdf = to_pandas(KernelSvmModel.fit(rings).predict(rings.rows)).sort_values(
        "margin"
    )
    assert linear_pdf.predicted_fraud.eq(linear_pdf.is_fraud).mean() < 0.7
    assert kernel_pdf.predicted_fraud.eq(kernel_pdf.is_fraud).mean() > 0.99
    assert kernel_pdf.fraud_probability.is_monotonic_increasing
    assert (kernel_pdf.fraud_probability - kernel_pdf.is_fraud).abs().mean() < 0.05


def test_fit_hinge_converges_or_logs_pass_limit(rings, caplog):
    def fit(max_passes):
        return fit_hinge(rings.rows, np.square, np.eye(2), 0.05, 1e-12, max_passes)

    pdf, solution = to_pandas(rings.rows), fit(100)
    features = np.square(np.stack(pdf.features))
    signs = 2 * pdf.is_fraud.to_numpy() - 1
    slacks = 1 + FINAL_SMOOTHING - signs * (features @ solution.weights + solution.bias)
    dual_coefs = 0.05 * signs * np.clip(slacks / (2 * FINAL_SMOOTHING), 0, 1)
    assert solution.converged and [
        *(dual_coefs @ features),
        dual_coefs.sum(),
    ] == pytest.approx([*solution.weights, 0], abs=1e-4)
    assert (
        not caplog.text and not fit(2).converged and "limit of 2 passes" in caplog.text
    )


def test_forest_is_deterministic_across_input_partitioning(rings):
    first_model, second_model = (
        ForestModel.fit(
            TrainingExamples.of(
                rings.rows.repartition(num_partitions), rings.counts, task_bytes=50_000
            ),
            30,
            4,
            4,
            1,
        )
        for num_partitions in (1, 7)
    )
    assert_same_rows(first_model.nodes, second_model.nodes)
    assert_same_rows(
        first_model.importances(["x", "y"]), second_model.importances(["x", "y"])
    )


def test_constant_feature_has_zero_importance(rings):
    padded = TrainingExamples(
        rings.rows.selectExpr(
            "* EXCEPT (features)", "features || array(0D) AS features"
        ),
        rings.counts,
    )
    importances = ForestModel.fit(padded, 5, 4, 4, 2).importances(
        ["x", "y", "constant"]
    )
    assert importances.collect()[-1] == ("constant", 0, 3)


def test_forest_probabilities_and_importances_match_mllib(rings, tmp_path):
    model = ForestModel.fit(rings, trees=5, max_depth=6, features_per_split=1, seed=1)
    mllib_model = RandomForestClassifier(
        weightCol="weight",
        numTrees=5,
        maxDepth=6,
        minInstancesPerNode=4,
        featureSubsetStrategy="1",
        seed=1,
    ).fit(cluster_similar_rows(rings, rings.rows.rdd.getNumPartitions()).for_mllib())
    # Reload to drop the training summary: it references the session, which is not serializable after observing a metric.
    mllib_model.save(str(tmp_path / "forest"))
    mllib_model = RandomForestClassificationModel.load(str(tmp_path / "forest"))
    probabilities = mllib_model.transform(rings.for_mllib()).select(
        vector_to_array("probability")[1].alias("p")
    )
    np.testing.assert_allclose(
        column(model.predict(rings.rows), "fraud_probability"),
        column(probabilities, "p"),
    )
    importances = column(model.importances(["x", "y"]), "importance", "feature")
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), atol=1e-5
    )


def test_rejects_forest_that_could_exceed_broadcast_limit(rings):
    with pytest.raises(ValueError, match="could outgrow"):
        ForestModel.fit(rings, max_depth=25)


@pytest.mark.parametrize(
    ("examples", "task_bytes", "groves", "tasks"),
    [
        (1_000, None, 8, 2),
        (1_542_400, None, 8, 10),
        (1_542_400, None, 1, 74),
        (1_542_400, 1 << 20, 8, 37),
        (10**10, None, 8, 14_902),
        (10**10, 1 << 30, 8, 1_863),
    ],
)
def test_subforests_split_fit_tasks_within_task_size_limit(
    examples, task_bytes, groves, tasks
):
    assert (
        count_subforest_tasks(examples, count_fit_tasks(examples, task_bytes), groves)
        == tasks
    )
