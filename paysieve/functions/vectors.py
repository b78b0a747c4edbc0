"""Conversions between named feature columns and a single ``array<double>`` column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES_COLUMN = "features"


def double_literal(value: float) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL expressions; one parse is much faster than building each element in Python."""
    return F.expr(f"array({', '.join(expressions)})")


def unpack_features(feature_names: Sequence[str]) -> list[Column]:
    """Expand the feature vector into one named column per feature."""
    return [
        F.expr(f"{FEATURES_COLUMN}[{index}] AS {name}")
        for index, name in enumerate(feature_names)
    ]


def linear_predictor(weights: Sequence[float], intercept: float) -> Column:
    """Return ``intercept`` plus the dot product of the feature vector and ``weights``."""
    terms = [
        f"{double_literal(weight)} * {FEATURES_COLUMN}[{index}]"
        for index, weight in enumerate(weights)
    ]
    return F.expr(" + ".join([double_literal(intercept), *terms]))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: Column, target: Column) -> Column:
    """Compute numerically stable binary cross-entropy from log-odds and a target in [0, 1]."""
    return (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - target * log_odds
    )
