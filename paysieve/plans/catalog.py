"""Registry of the predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysieve.plans import (
    evaluation,
    exchange,
    exploration,
    features,
    investigation,
    models,
    reports,
    scoring,
    senders,
    streams,
)

QUERY_MODULES = (
    reports,
    exploration,
    senders,
    investigation,
    evaluation,
    exchange,
    features,
    models,
    scoring,
    streams,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` that return a DataFrame, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and member.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }
