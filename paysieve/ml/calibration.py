"""Platt scaling (Platt, 1999): calibrate scores by fitting a sigmoid that predicts the label.

A single model is calibrated with MLlib. Multiple models are calibrated together by Newton's method with step
halving: each iteration is one grouped aggregation over the distinct scores, and the parameters stay in a DataFrame.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.evaluation import class_count_aggs
from paysieve.functions.vectors import log_loss, sigmoid
from paysieve.operators.lookup import join_lookup, measure_table_bytes
from paysieve.session import materialize

MAX_ITERATIONS = 200
RELATIVE_TOLERANCE = 1e-7


def fit_sigmoid(
    scored_df: DataFrame,
    score: str,
    num_fraud: int,
    num_legit: int,
    weight: Column | float = 1.0,
) -> tuple[float, float]:
    """Return the :func:`platt_scaling` slope and intercept for a single model with the given class counts."""
    target = F.when(
        F.col("is_fraud") == 1, (num_fraud + 1) / (num_fraud + 2)
    ).otherwise(1 / (num_legit + 2))
    fraud_weight = weight * target
    legit_weight = weight * (1 - target)
    weighted_labels = F.stack(
        F.lit(2), F.lit(1), fraud_weight, F.lit(0), legit_weight
    ).alias("label", "weight")
    examples_df = scored_df.select(
        array_to_vector(F.array(score)).alias("features"), weighted_labels
    )
    model = LogisticRegression(weightCol="weight", tol=RELATIVE_TOLERANCE).fit(
        examples_df
    )
    return float(model.coefficients[0]), model.intercept


def platt_scaling(
    scored_df: DataFrame, by: str = "model_used", score: str = "fraud_probability"
) -> DataFrame:
    """Return ``by, positives, negatives, slope, intercept, log_loss`` for each model that can be calibrated.

    A model needs both classes and at least two distinct scores. The calibrated probability is the sigmoid of
    ``slope * score + intercept``. The targets are smoothed to ``(P+1)/(P+2)`` and ``1/(N+2)``, so a finite
    optimum exists even when the classes are perfectly separable.
    """
    non_null_df = scored_df.filter(F.col(score).isNotNull())
    score_counts_df = materialize(
        non_null_df.groupBy(by, F.col(score).alias("score")).agg(*class_count_aggs())
    )
    model_stats_df = score_counts_df.groupBy(by).agg(
        F.sum("positives").alias("frauds"),
        F.sum("negatives").alias("legits"),
        F.avg("score").alias("centre"),
        (F.max("score") - F.min("score")).alias("width"),
    )
    # The log-odds are a * x + b for the normalised score x; (da, db) is the step to try next.
    state_df = materialize(
        model_stats_df.filter("frauds > 0 AND legits > 0 AND width > 0").selectExpr(
            "*",
            "0D AS a",
            "ln((frauds + 1) / (legits + 1)) AS b",
            "0D AS da",
            "0D AS db",
            "double('Infinity') AS loss",
            "double('Infinity') AS expected_gain",
        )
    )
    state_bytes = measure_table_bytes(state_df)
    for _ in range(MAX_ITERATIONS):
        state_df = materialize(
            _newton_step(
                join_lookup(score_counts_df, state_df, by, state_bytes).filter(
                    "a IS NOT NULL"
                ),
                state_df.columns,
            )
        )
        if state_df.filter(f"expected_gain > {RELATIVE_TOLERANCE} * loss").isEmpty():
            return state_df.selectExpr(
                by,
                "frauds AS positives",
                "legits AS negatives",
                "a / width AS slope",
                "b - a * centre / width AS intercept",
                "loss / (frauds + legits) AS log_loss",
            )
    raise RuntimeError(
        f"Platt scaling did not converge in {MAX_ITERATIONS} iterations."
    )


def _newton_step(score_counts_df: DataFrame, state_cols: list[str]) -> DataFrame:
    """Evaluate each model's step: accept it and propose the next if the loss does not increase, otherwise halve it."""
    x = F.expr("(score - centre) / width")
    log_odds = F.expr("a + da") * x + F.expr("b + db")
    row_count = F.expr("positives + negatives")
    target = (
        F.expr("positives * ((frauds + 1) / (frauds + 2)) + negatives / (legits + 2)")
        / row_count
    )
    residual = row_count * (sigmoid(log_odds) - target)
    curvature = row_count * sigmoid(log_odds) * sigmoid(-log_odds)
    trial_df = score_counts_df.groupBy(*state_cols).agg(
        F.sum(row_count * log_loss(log_odds, target)).alias("tried"),
        F.sum(residual * x).alias("ga"),
        F.sum(residual).alias("gb"),
        (F.sum(curvature * x * x) + 1e-12).alias("haa"),
        F.sum(curvature * x).alias("hab"),
        (F.sum(curvature) + 1e-12).alias("hbb"),
    )
    next_step_df = trial_df.selectExpr(
        "*",
        "(hab * gb - hbb * ga) / (haa * hbb - hab * hab) AS next_da",
        "(hab * ga - haa * gb) / (haa * hbb - hab * hab) AS next_db",
    )
    update_exprs = {
        "a": ("a + da", "a"),
        "b": ("b + db", "b"),
        "da": ("next_da", "da / 2"),
        "db": ("next_db", "db / 2"),
        "loss": ("tried", "loss"),
        "expected_gain": ("-(ga * next_da + gb * next_db)", "expected_gain / 2"),
    }
    updates = {
        name: F.expr(f"IF(tried <= loss, {if_accepted}, {if_rejected})")
        for name, (if_accepted, if_rejected) in update_exprs.items()
    }
    return next_step_df.withColumns(updates).select(state_cols)
