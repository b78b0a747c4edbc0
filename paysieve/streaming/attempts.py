"""Streaming risk scoring of raw payment attempts from a gateway."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.analytics.history import HISTORY_COLUMNS, with_point_in_time_signals
from paysieve.functions.signals import time_features
from paysieve.functions.times import DAY_MICROS
from paysieve.ml.bundle import LatestBundleLoader
from paysieve.session import materialize
from paysieve.sources.store import Table, get_time_range
from paysieve.streaming.runner import filter_earlier_batches, start_stream, store_batch

OUTPUT_COLUMNS = (
    "attempt_id",
    "velocity_1hr",
    "failure_count_24hr",
    "prior_fraud_flag",
    "risk_score",
)


class AttemptScorer:
    """Score each attempt once, using the latest published model and the sender's history as of its arrival.

    Scores are final: a late-arriving attempt never changes them, even if its event time is earlier. History is
    stored in tables instead of streaming state, and each micro-batch reads only the days in its lookback window.
    """

    def __init__(self, spark: SparkSession, model_location: str, location: str) -> None:
        self._location = location
        self._model = LatestBundleLoader(spark, model_location)
        self._attempts = Table(spark, f"{location}/attempts", time="attempted_at")
        self._frauds = Table(spark, f"{location}/frauds")
        self._results = Table(spark, f"{location}/results")

    def start(self, attempts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``attempts``.

        Within a micro-batch, attempts are ordered by ``received_at``, then by ID. Results are therefore independent
        of batch boundaries as long as files arrive in that order. Duplicates may arrive at any time.
        """
        return start_stream(attempts, self._location, self._handle, interval)

    def read(self) -> DataFrame:
        """Return all attempts scored so far."""
        return self._results.read().drop("batch_id")

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = materialize(batch_df.distinct())
        min_micros, max_micros = get_time_range(new_attempts, "attempted_at")
        history = new_attempts.select(*HISTORY_COLUMNS).limit(0)
        if batch_id > 0:
            recent_attempts = filter_earlier_batches(
                self._attempts.between(min_micros - DAY_MICROS, max_micros), batch_id
            )
            new_attempts = materialize(
                new_attempts.join(recent_attempts, "attempt_id", "left_anti")
            )
            # Prior fraud has an unbounded lookback, so frauds are also stored in a separate table that is cheap to scan.
            frauds = filter_earlier_batches(self._frauds.read(), batch_id).join(
                recent_attempts, "attempt_id", "left_anti"
            )
            history = recent_attempts.unionByName(frauds).select(*HISTORY_COLUMNS)

        valid_amount = F.when(
            (F.col("amount") >= 0) & (F.col("amount") < math.inf), F.col("amount")
        )
        attempt_features = time_features("attempted_at") | {"amount": valid_amount}
        requests = with_point_in_time_signals(new_attempts, history).withColumns(
            attempt_features
        )
        store_batch(
            self._results,
            self._model.get().score(requests, OUTPUT_COLUMNS).drop("transaction_id"),
            batch_id,
        )
        store_batch(self._attempts, new_attempts.select(*HISTORY_COLUMNS), batch_id)
        store_batch(
            self._frauds,
            new_attempts.filter(F.col("is_fraud") == 1).select(*HISTORY_COLUMNS),
            batch_id,
        )
