"""A linear support vector classifier fitted with Newton's method on features computed on the fly.

MLlib's ``LinearSVC`` stores every row's features and needs hundreds of passes on the non-smooth hinge loss. Following
Chapelle (2007), this module smooths the hinge, shrinking the smoothing width to :data:`FINAL_SMOOTHING`, and
converges in about twenty passes. In each pass, Spark sums the per-task loss, gradient and Hessian.

Larger inputs need more passes, so a large fit is warm-started on progressively larger samples. The loss is piecewise
quadratic, with a breakpoint at each end of the smoothed region. Rows far from both breakpoints are aggregated once,
and Newton steps scan only the remaining rows, the *active set*. Convergence is always checked on all rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix, matrix_to_list_array
from paysieve.functions.vectors import FEATURES_COLUMN
from paysieve.ml.training_set import TrainingExamples
from paysieve.operators.sampling import uniform
from paysieve.session import Workspace

logger = logging.getLogger(__name__)

# Wide enough that every row starts in the smoothed region of the loss.
INITIAL_SMOOTHING = 2.0
FINAL_SMOOTHING = 0.125
INITIAL_DAMPING = 0.25
ROWS_PER_CHUNK = 512

# These affect how fast a large fit converges, not the optimum it converges to.
MAX_UNREHEARSED_ROWS = 250_000
WARM_START_RATIO = 8
DAMPING_ROWS = 4096
# A row is active if its margin is within this many standard deviations of a breakpoint.
# The standard deviation is estimated along UNCERTAINTY_DIRECTIONS random directions.
DOUBT_DEVIATIONS = 3
UNCERTAINTY_DIRECTIONS = 12

Basis = Callable[[np.ndarray], np.ndarray]


class HingeFit(NamedTuple):
    """The fitted basis weights and bias, the number of passes, and whether the fit converged."""

    weights: np.ndarray
    bias: float
    passes: int
    converged: bool


class _LossEvaluation(NamedTuple):
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


class _OptimizerState(NamedTuple):
    point: np.ndarray
    first: _LossEvaluation
    last: _LossEvaluation
    passes: int
    converged: bool


def fit_hinge(
    rows: DataFrame,
    basis: Basis,
    whitening: np.ndarray,
    c: float,
    tolerance: float,
    max_passes: int,
) -> HingeFit:
    """Minimise half the squared weights plus ``c`` times the weighted hinge loss on ``basis(vector) @ whitening``.

    The fit stops when the expected relative decrease in the objective falls below ``tolerance``. If it reaches
    ``max_passes`` first, it logs a warning and returns ``converged=False``.
    """
    problem = _HingeProblem.of(basis, whitening, c, tolerance)
    return problem.outcome(problem.solve(rows, max_passes))


def fit_hinge_with_warm_start(
    examples: TrainingExamples,
    basis: Basis,
    whitening: np.ndarray,
    c: float,
    tolerance: float,
    max_passes: int,
    seed: int,
) -> HingeFit:
    """Solve the same problem as :func:`fit_hinge` to the same tolerance, with fewer full passes on large inputs."""
    rows = examples.in_few_tasks().rows
    num_rows = examples.counts.total
    if num_rows <= MAX_UNREHEARSED_ROWS:
        return fit_hinge(rows, basis, whitening, c, tolerance, max_passes)
    problem = _HingeProblem.of(basis, whitening, c, tolerance)
    with Workspace(rows.sparkSession, "rehearsals") as workspace:
        fraction, sample_df, warm_starts = (
            1.0,
            rows.select("row_id", "is_fraud", "weight", FEATURES_COLUMN),
            [],
        )
        while fraction * num_rows > MAX_UNREHEARSED_ROWS:
            fraction /= WARM_START_RATIO
            sample_df = workspace.stage(
                sample_df.filter(uniform("row_id", seed, "rehearsal") < fraction)
            )
            # Upweight sampled rows by less than the inverse sampling fraction to avoid overfitting rare rows.
            subproblem = problem._replace(
                c=c / fraction ** (2 / 3),
                tolerance=whitening.shape[1] / (fraction * num_rows),
            )
            warm_starts.append((sample_df, subproblem))
        sample_df, prev_problem = warm_starts.pop()
        state = prev_problem.solve(sample_df, max_passes)
        damping = (
            state.first.curvature
            / prev_problem.c
            * min(INITIAL_DAMPING, DAMPING_ROWS / (fraction * num_rows))
        )
        for sample_df, subproblem in reversed(warm_starts):
            state, prev_problem = (
                subproblem.improve(
                    sample_df,
                    state,
                    prev_problem.reach,
                    subproblem.c * damping,
                    max_passes,
                ),
                subproblem,
            )
    return problem.outcome(
        problem.refine(rows, state, prev_problem.reach, c * damping, max_passes)
    )


class _HingeProblem(NamedTuple):
    """A smoothed hinge loss minimisation problem.

    Tasks compute in the unwhitened basis so that they only need the weights; ``mapping`` whitens their sums.
    """

    basis: Basis
    mapping: np.ndarray
    c: float
    tolerance: float

    @classmethod
    def of(
        cls, basis: Basis, whitening: np.ndarray, c: float, tolerance: float
    ) -> _HingeProblem:
        # Treat the bias as the weight of an extra constant feature.
        mapping = np.pad(whitening, ((0, 1), (0, 1)))
        mapping[-1, -1] = 1
        return cls(basis, mapping, c, tolerance)

    @property
    def reach(self) -> float:
        """The radius of the sampling error around this problem's optimum, in the norm defined by its Hessian."""
        return DOUBT_DEVIATIONS * math.sqrt(self.c)

    def outcome(self, state: _OptimizerState) -> HingeFit:
        point, _, _, passes, converged = state
        if not converged:
            logger.warning(
                "The support vector classifier reached its limit of %d passes before it converged.",
                passes,
            )
        return HingeFit(
            self.mapping[:-1, :-1] @ point[:-1], float(point[-1]), passes, converged
        )

    def solve(self, rows: DataFrame, max_passes: int) -> _OptimizerState:
        """Run Newton's method from zero weights, scanning all rows in every pass."""
        initial_point = np.zeros(self.mapping.shape[1])
        return self._descend(
            partial(self._objective, rows),
            initial_point,
            INITIAL_SMOOTHING,
            0.0,
            max_passes,
        )

    def refine(
        self,
        rows: DataFrame,
        state: _OptimizerState,
        reach: float,
        damping: np.ndarray,
        max_passes: int,
    ) -> _OptimizerState:
        """Repeat :meth:`improve` until it converges at its initial point, where its objective is exact for all rows."""
        passes, best_loss = 0, np.inf
        while True:
            state = self.improve(rows, state, reach, damping, max_passes - passes)
            passes += state.passes
            converged = state.converged and state.passes == 1
            if converged or passes >= max_passes:
                return state._replace(passes=passes, converged=converged)
            # If the loss did not decrease, the active set was too small, so widen it.
            reach *= 1 if state.first.loss < best_loss else 4
            best_loss = min(best_loss, state.first.loss)
            damping = damping / 2**state.passes

    def improve(
        self,
        rows: DataFrame,
        state: _OptimizerState,
        reach: float,
        damping: np.ndarray,
        max_passes: int,
    ) -> _OptimizerState:
        """Scan all rows once, then optimise assuming that only rows in the active set can cross a breakpoint."""
        spark = rows.sparkSession
        initial_point = state.point
        noise = np.random.default_rng(0).normal(
            size=(len(initial_point), UNCERTAINTY_DIRECTIONS)
        ) / math.sqrt(UNCERTAINTY_DIRECTIONS)
        perturbations = (
            reach
            * self.mapping
            @ np.linalg.solve(np.linalg.cholesky(state.last.curvature).T, noise)
        )
        with Workspace(spark, "doubtful") as workspace:
            partial_sums_df = workspace.stage(
                _compute_partial_sums(
                    rows,
                    self.basis,
                    self.mapping @ initial_point,
                    self.c,
                    FINAL_SMOOTHING,
                    perturbations,
                )
            )
            inactive_eval = self._total(partial_sums_df.filter("line >= 0"))
            example_columns = [
                "sums[0] AS is_fraud",
                "sums[1] AS weight",
                f"slice(sums, 3, size(sums)) AS {FEATURES_COLUMN}",
            ]
            active_df = partial_sums_df.filter("line < 0").selectExpr(*example_columns)

            def objective(point: np.ndarray, smoothing: float) -> _LossEvaluation:
                active_eval = self._objective(active_df, point, smoothing)
                step = point - initial_point
                gradient_delta = inactive_eval.curvature @ step
                return _LossEvaluation(
                    active_eval.loss
                    + inactive_eval.loss
                    + (inactive_eval.gradient + gradient_delta / 2) @ step,
                    active_eval.gradient + inactive_eval.gradient + gradient_delta,
                    active_eval.curvature + inactive_eval.curvature,
                )

            return self._descend(
                objective, initial_point, FINAL_SMOOTHING, damping, max_passes
            )

    def _descend(
        self,
        objective: Callable[[np.ndarray, float], _LossEvaluation],
        point: np.ndarray,
        smoothing: float,
        damping: np.ndarray | float,
        max_passes: int,
    ) -> _OptimizerState:
        candidate, loss = point, np.inf
        first_eval = last_eval = objective(point, smoothing)
        for passes in range(1, max_passes + 1):
            current_eval = (
                first_eval if passes == 1 else objective(candidate, smoothing)
            )
            if current_eval.loss > loss:
                candidate = point + (candidate - point) / 4
                damping = 4 * damping
                continue
            point = candidate
            loss = current_eval.loss
            last_eval = current_eval
            expected_decrease = (
                current_eval.gradient
                @ np.linalg.solve(current_eval.curvature, current_eval.gradient)
                / 2
            )
            if (
                smoothing == FINAL_SMOOTHING
                and expected_decrease < self.tolerance * abs(loss)
            ):
                return _OptimizerState(point, first_eval, last_eval, passes, True)
            # Only rows near the margin contribute to the Hessian, so an undamped step overshoots when there are few.
            # Damp it with a decaying fraction of the first pass's Hessian, to which all rows contributed.
            candidate = point - np.linalg.solve(
                current_eval.curvature + damping, current_eval.gradient
            )
            damping = (
                INITIAL_DAMPING * current_eval.curvature
                if smoothing == INITIAL_SMOOTHING
                else damping / 2
            )
            if smoothing > FINAL_SMOOTHING:
                smoothing, loss = smoothing / 2, np.inf
        return _OptimizerState(point, first_eval, last_eval, max_passes, False)

    def _objective(
        self, rows: DataFrame, point: np.ndarray, smoothing: float
    ) -> _LossEvaluation:
        """Compute the L2-regularised loss, gradient and Hessian in one pass over ``rows``."""
        loss, gradient, hessian = self._total(
            _compute_partial_sums(
                rows, self.basis, self.mapping @ point, self.c, smoothing
            )
        )
        return _LossEvaluation(
            loss + point[:-1] @ point[:-1] / 2,
            gradient + np.append(point[:-1], 0),
            # The bias is not regularised; the 1 on its diagonal entry only keeps the Hessian invertible.
            hessian + np.eye(len(point)),
        )

    def _total(self, lines: DataFrame) -> _LossEvaluation:
        sum_expr = vector_to_array(
            Summarizer.sum(array_to_vector(F.col("sums")))
        ).alias("sums")
        sums = to_matrix(
            lines.groupBy("line").agg(sum_expr).toArrow().sort_by("line")["sums"]
        )
        return _LossEvaluation(
            sums[-1, 0],
            sums[-2] @ self.mapping,
            self.mapping.T @ sums[:-2] @ self.mapping,
        )


def _compute_partial_sums(
    rows: DataFrame,
    basis: Basis,
    weights: np.ndarray,
    c: float,
    smoothing: float,
    perturbations: np.ndarray | None = None,
) -> DataFrame:
    """Return per-partition sums indexed by ``line``: the Hessian rows, then the gradient, then the loss.

    A row that the weight ``perturbations`` could move across a breakpoint is excluded from the sums. It is emitted
    with ``line = -1`` instead, holding its label, weight and feature vector.
    """
    num_weights = len(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights + 2, num_weights))
        hessian_buffer = []

        def flush_hessian_buffer() -> None:
            stacked = np.vstack([np.empty((0, num_weights)), *hessian_buffer])
            sums[:num_weights] += stacked.T @ stacked
            hessian_buffer.clear()

        for batch in batches:
            matrix = np.column_stack(
                [batch["is_fraud"], batch["weight"], to_matrix(batch[FEATURES_COLUMN])]
            )
            is_active = np.zeros(len(matrix), bool)
            for chunk in (
                slice(start, start + ROWS_PER_CHUNK)
                for start in range(0, len(matrix), ROWS_PER_CHUNK)
            ):
                basis_values = basis(matrix[chunk, 2:])
                signs = 2 * matrix[chunk, 0] - 1
                costs = c * matrix[chunk, 1]
                slacks = (
                    1 + smoothing - signs * (basis_values @ weights[:-1] + weights[-1])
                )
                slopes = np.clip(slacks / (2 * smoothing), 0, 1)
                if perturbations is not None:
                    breakpoint_distances = np.abs(
                        np.abs(slacks - smoothing) - smoothing
                    )
                    is_active[chunk] = breakpoint_distances < np.linalg.norm(
                        basis_values @ perturbations[:-1] + perturbations[-1], axis=1
                    )
                    slopes[is_active[chunk]] = 0
                is_quadratic = (slopes > 0) & (slopes < 1)
                sqrt_curvatures = np.sqrt(costs[is_quadratic, None] / (2 * smoothing))
                hessian_buffer.append(
                    np.hstack(
                        [basis_values[is_quadratic] * sqrt_curvatures, sqrt_curvatures]
                    )
                )
                if (
                    sum(map(len, hessian_buffer)) >= ROWS_PER_CHUNK
                    or len(hessian_buffer) == ROWS_PER_CHUNK
                ):
                    flush_hessian_buffer()
                margin_gradients = -costs * slopes * signs
                sums[num_weights] += np.append(
                    margin_gradients @ basis_values, margin_gradients.sum()
                )
                sums[num_weights + 1, 0] += (costs * slopes) @ (
                    slacks - slopes * smoothing
                )
            if is_active.any():
                yield pa.record_batch(
                    {
                        "line": np.full(is_active.sum(), -1),
                        "sums": matrix_to_list_array(matrix[is_active]),
                    }
                )
        flush_hessian_buffer()
        yield pa.record_batch(
            {"line": np.arange(num_weights + 2), "sums": matrix_to_list_array(sums)}
        )

    return rows.select("is_fraud", "weight", FEATURES_COLUMN).mapInArrow(
        aggregate_partition, "line long, sums array<double>"
    )
