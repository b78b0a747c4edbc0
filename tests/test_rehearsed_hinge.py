"""Test that warm-started SVM training reaches the full-data optimum in fewer passes."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.ml import hinge
from paysieve.ml.kernel_svm import KernelDecisionFunction
from paysieve.ml.smote import ClassCounts
from paysieve.ml.training_set import TrainingExamples
from tests.support import column

NUM_ROWS = 40_000


@pytest.fixture(scope="module")
def blurred_disc(spark):
    points_df = spark.range(NUM_ROWS).selectExpr(
        "id", *(f"hash(id, '{name}') / 2e9 AS {name}" for name in "xyz")
    )
    labelled_df = points_df.selectExpr(
        "string(id) AS row_id",
        "int(x * x + y * y + z / 2 < 0.5) AS is_fraud",
        "array(x, y) AS features",
    )
    return TrainingExamples.of(labelled_df, ClassCounts.of(labelled_df))


def test_warm_start_reaches_same_optimum_with_under_half_the_evaluations(
    spark, blurred_disc, monkeypatch
):
    monkeypatch.setattr(hinge, "MAX_UNREHEARSED_ROWS", NUM_ROWS // 4)
    evaluations = spark.sparkContext.accumulator(0)

    def counting_basis(batch):
        evaluations.add(len(batch))
        return np.square(batch)

    cold_fit = hinge.fit_hinge(
        blurred_disc.rows, counting_basis, np.eye(2), 1.5, 1e-13, 100
    )
    cold_evaluations, evaluations.value = evaluations.value, 0
    warm_fit = hinge.fit_hinge_with_warm_start(
        blurred_disc, counting_basis, np.eye(2), 1.5, 1e-13, 100, seed=1
    )
    assert warm_fit.converged and NUM_ROWS < evaluations.value < cold_evaluations / 2
    assert [*warm_fit.weights, warm_fit.bias] == pytest.approx(
        [*cold_fit.weights, cold_fit.bias], abs=1e-4
    )


def test_kernel_margins_are_unchanged_when_active_set_is_too_small(
    blurred_disc, monkeypatch
):
    def compute_margins():
        model = KernelDecisionFunction.fit(
            blurred_disc, gamma=1.0, c=1.5, landmarks=8, max_passes=100, seed=1
        )
        assert model.converged
        return column(
            blurred_disc.rows.select(model.column().alias("margin")), "margin"
        )

    expected = compute_margins()
    monkeypatch.setattr(hinge, "MAX_UNREHEARSED_ROWS", NUM_ROWS // 4)
    monkeypatch.setattr(hinge, "DOUBT_DEVIATIONS", 1e-4)
    np.testing.assert_allclose(compute_margins(), expected, atol=0.01)
