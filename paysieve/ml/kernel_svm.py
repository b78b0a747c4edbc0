"""An RBF-kernel support vector classifier whose cost is linear in the number of rows.

The kernel is approximated by the Nyström method (Williams and Seeger, 2001): each row is represented by its
kernel values against a fixed number of *landmarks* sampled from the examples, and a linear classifier is
fitted to all rows in that space. The margin is then a weighted sum of kernel values.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix
from paysieve.functions.numbers import flag
from paysieve.functions.vectors import FEATURES_COLUMN, sigmoid
from paysieve.ml.calibration import fit_sigmoid
from paysieve.ml.hinge import Basis, fit_hinge_with_warm_start
from paysieve.ml.training_set import TrainingExamples
from paysieve.operators.sampling import SEED, sample_rows
from paysieve.schemas import SVM
from paysieve.session import run_concurrently, materialize
from paysieve.sources import files

logger = logging.getLogger(__name__)

NUM_LANDMARKS = 512
MAX_PASSES = 200
TOLERANCE = 1e-7

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as noise.
MIN_EIGENVALUE_RATIO = 1e-7

# Keeps the probability increasing with the margin even if the holdout margins do not predict the label.
MIN_SLOPE = 1e-6


@dataclass(frozen=True)
class KernelDecisionFunction:
    """The decision function: ``bias`` plus the weighted kernel values against the landmarks."""

    gamma: float
    landmarks: list[list[float]]
    weights: list[float]
    bias: float
    passes: int
    converged: bool

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        gamma: float,
        c: float,
        landmarks: int,
        max_passes: int,
        seed: int,
    ) -> KernelDecisionFunction:
        """Minimise half the squared norm plus ``c`` times the weighted hinge loss."""
        landmarks_df = sample_rows(
            examples.rows, "row_id", landmarks, examples.counts.total, seed
        )
        landmark_vectors = [row[FEATURES_COLUMN] for row in landmarks_df.collect()]
        kernel = _make_kernel_basis(landmark_vectors, gamma, np.matmul)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel(np.array(landmark_vectors)))
        is_significant = eigenvalues > MIN_EIGENVALUE_RATIO * eigenvalues.max()
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        weights, *other_fields = fit_hinge_with_warm_start(
            examples, kernel, whitening, c, TOLERANCE, max_passes, seed
        )
        return cls(gamma, landmark_vectors, weights.tolist(), *other_fields)

    def column(self) -> Column:
        """Return each row's margin as a column. Avoids BLAS, whose rounding depends on a row's position in the batch."""
        kernel = _make_kernel_basis(
            self.landmarks, self.gamma, partial(np.einsum, "ij,jk->ik")
        )
        weights, bias = np.array(self.weights), self.bias

        @F.arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum("ij,j->i", kernel(to_matrix(vectors)), weights) + bias
            )

        return margin(FEATURES_COLUMN)


@dataclass(frozen=True)
class KernelSvmModel:
    """A kernel decision function with a sigmoid that calibrates its margin into a probability."""

    name: ClassVar[str] = SVM

    margin: KernelDecisionFunction
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        c: float = 1.5,
        landmarks: int = NUM_LANDMARKS,
        max_passes: int = MAX_PASSES,
        seed: int = SEED,
    ) -> KernelSvmModel:
        """Fit the decision function on all examples, and calibrate on real payments held out from a second classifier.

        The kernel's gamma is ``1 / (number of features * variance of all feature values)``. More ``landmarks``
        approximate the exact kernel more closely. Fitting stops on convergence; ``max_passes`` is a safeguard.
        """
        num_values, variance = (
            examples.rows.select(F.explode(FEATURES_COLUMN))
            .agg(F.count("col"), F.var_pop("col"))
            .first()
        )
        gamma = examples.counts.total / (num_values * variance) if variance else 1.0

        def fit_decision_function(
            train_examples: TrainingExamples,
        ) -> KernelDecisionFunction:
            return KernelDecisionFunction.fit(
                train_examples, gamma, c, landmarks, max_passes, seed
            )

        steps = [
            lambda: fit_decision_function(examples),
            lambda: _fit_holdout_sigmoid(examples, fit_decision_function, seed),
        ]
        decision_function, (slope, intercept) = run_concurrently(
            examples.rows.sparkSession, steps
        )
        return cls(decision_function, slope, intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``fraud_probability`` and ``predicted_fraud``, which flags rows with a positive margin."""
        margin = F.col("margin")
        return df.withColumn("margin", self.margin.column()).withColumns(
            {
                "fraud_probability": sigmoid(self.slope * margin + self.intercept),
                "predicted_fraud": flag(margin > 0),
            }
        )

    def save(self, spark: SparkSession, bundle_dir: str) -> None:
        """Save the model to a bundle directory."""
        files.write_json(spark, f"{bundle_dir}/svm.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, bundle_dir: str) -> KernelSvmModel:
        """Load the model from a bundle directory."""
        params = files.read_json(spark, f"{bundle_dir}/svm.json")
        return cls(
            KernelDecisionFunction(**params["margin"]),
            params["slope"],
            params["intercept"],
        )


def _make_kernel_basis(
    landmarks: list[list[float]], gamma: float, matmul: Callable[..., np.ndarray]
) -> Basis:
    """Return a function that maps feature vectors to their RBF kernel values against the landmarks."""
    scaled_landmarks_t = 2 * gamma * np.array(landmarks).T.copy()
    scaled_sq_norms = gamma * np.square(landmarks).sum(axis=1)

    def kernel(vectors: np.ndarray) -> np.ndarray:
        # Clip to avoid overflow when squaring; at this magnitude the kernel values are already zero.
        vectors = vectors.clip(-1e100, 1e100)
        exponents = matmul(vectors, scaled_landmarks_t)
        exponents -= scaled_sq_norms
        exponents -= gamma * np.square(vectors).sum(axis=1)[:, None]
        return np.exp(exponents, out=exponents)

    return kernel


def _fit_holdout_sigmoid(
    examples: TrainingExamples,
    fit_decision_function: Callable[[TrainingExamples], KernelDecisionFunction],
    seed: int,
) -> tuple[float, float]:
    # Use a different seed from the train/test split, or the same rows would be sampled first again.
    train_examples, holdout = examples.hold_out(seed + 1)
    scored_df = materialize(
        holdout.rows.select(
            "is_fraud",
            "weight",
            fit_decision_function(train_examples).column().alias("margin"),
        )
    )
    slope, intercept = fit_sigmoid(
        scored_df, "margin", holdout.counts.fraud, holdout.counts.legit, F.col("weight")
    )
    if slope > MIN_SLOPE:
        return slope, intercept
    logger.warning(
        "Held-out margins do not rise with fraud, so the kernel classifier's probabilities stay near 0.5."
    )
    return MIN_SLOPE, 0.0
