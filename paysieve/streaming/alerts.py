"""Streaming alerts on payments, predictions and payment attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.analytics.history import with_history_signals
from paysieve.analytics.reports import (
    VELOCITY_ALERT_THRESHOLD,
    detect_anomalies,
    cleared_predictions,
)
from paysieve.functions.times import DAY_MICROS, HOUR_MICROS, to_micros
from paysieve.operators.lookup import join_lookup, salted_join
from paysieve.session import run_concurrently, materialize
from paysieve.sources.store import KeyedTable, SortedTable, Table, get_time_range
from paysieve.streaming.runner import (
    AppendJob,
    batch_label,
    filter_earlier_batches,
    start_stream,
    store_batch,
    append_idempotently,
)

MAX_LATENESS_MICROS = DAY_MICROS
FRAUD_COLUMNS = ("transaction_id", "amount", "sender_upi")
CLEARED_COLUMNS = ("transaction_id", "model_used", "scored_at", "fraud_probability")


class AnomalyAlerts(AppendJob):
    """Stateless job that emits one alert per payment and matching anomaly rule."""

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``payments``."""
        return self._start(detect_anomalies(payments), interval)


class MissedFraudAlerts:
    """Emit one alert per fraudulent payment and prediction that cleared it, as soon as both have arrived.

    The delay between the two is unbounded, and most cleared predictions never match a fraud. Both sides are therefore
    stored in tables sorted by transaction ID instead of in streaming state, and each micro-batch looks up its IDs there.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._alerts = Table(spark, location)
        self._frauds = SortedTable(spark, f"{location}/frauds", "transaction_id")
        self._cleared = SortedTable(spark, f"{location}/cleared", "transaction_id")

    def start(
        self, payments: DataFrame, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``payments`` and ``predictions``."""
        frauds = payments.filter(F.col("is_fraud") == 1).select(
            *FRAUD_COLUMNS, "is_fraud"
        )
        events = frauds.unionByName(
            cleared_predictions(predictions).select(*CLEARED_COLUMNS),
            allowMissingColumns=True,
        )
        return start_stream(events, self._alerts.location, self._handle, interval)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        new_frauds = events.filter("is_fraud = 1").select(*FRAUD_COLUMNS, "is_fraud")
        new_cleared = events.filter("is_fraud IS NULL").select(*CLEARED_COLUMNS)
        store_batch(self._frauds, new_frauds, batch_id)
        store_batch(self._cleared, new_cleared, batch_id)

        # The micro-batch is the lookup side of both joins, so stored rows are not shuffled as long as it is small.
        cleared_ids = new_cleared.select(
            "transaction_id", F.lit(True).alias("is_asked")
        ).distinct()
        candidate_frauds = join_lookup(
            self._frauds.candidates_for(new_cleared), cleared_ids, "transaction_id"
        )
        matched_frauds = candidate_frauds.filter("is_asked").select(new_frauds.columns)
        earlier_cleared = filter_earlier_batches(
            self._cleared.candidates_for(new_frauds), batch_id
        )
        new_fraud_alerts = join_lookup(
            earlier_cleared, new_frauds, "transaction_id"
        ).filter("is_fraud = 1")
        alerts = salted_join(new_cleared, matched_frauds, "transaction_id").unionByName(
            new_fraud_alerts
        )
        append_idempotently(
            self._alerts,
            alerts.select(*FRAUD_COLUMNS, *CLEARED_COLUMNS[1:]),
            batch_label(batch_id),
        )


class VelocityAlerts:
    """Emit one alert per attempt that is at least its sender's 15th within an hour.

    A late attempt can increase the counts of attempts that were already processed. Each micro-batch is therefore
    stored, and its senders' counts are recomputed over the affected time range. Counts only increase, so the upsert
    keeps the highest and no alert has to wait for a watermark. Attempts over a day late are written to ``too_late``.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._history = Table(spark, f"{location}/attempts", time="attempted_at")
        self._alerts = KeyedTable(
            spark, f"{location}/alerts", ["attempt_id"], ["velocity_1hr"]
        )
        self.too_late = KeyedTable(
            spark, f"{location}/too_late", ["attempt_id"], ["received_at"]
        )

    def start(self, attempts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``attempts``."""
        return start_stream(attempts, self._location, self._handle, interval)

    def read(self) -> DataFrame:
        """Return all alerts emitted so far, each with its current count."""
        return self._alerts.read()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        is_late = (
            to_micros("received_at") - to_micros("attempted_at") > MAX_LATENESS_MICROS
        )
        on_time = batch_df.filter(~is_late & F.col("sender_upi").isNotNull())
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: append_idempotently(
                    self.too_late, batch_df.filter(is_late).distinct(), label
                ),
                lambda: self._recount(
                    materialize(
                        on_time.select("attempt_id", "sender_upi", "attempted_at")
                    ),
                    label,
                ),
            ],
        )

    def _recount(self, new_attempts: DataFrame, label: str) -> None:
        attempted_at = F.col("attempted_at")
        min_micros, max_micros = get_time_range(new_attempts, "attempted_at")
        append_idempotently(self._history, new_attempts, label)
        history = self._history.between(
            min_micros - HOUR_MICROS, max_micros + HOUR_MICROS
        )

        # A sender's counts can change from its first new attempt until an hour after its last.
        sender_ranges = new_attempts.groupBy("sender_upi").agg(
            F.min(attempted_at).alias("first"), F.max(attempted_at).alias("last")
        )
        affected = salted_join(history, sender_ranges, "sender_upi").filter(
            "attempted_at BETWEEN first - INTERVAL 1 HOUR AND last + INTERVAL 1 HOUR"
        )
        velocities = with_history_signals(affected, "velocity_1hr", keep=("first",))
        alerts = velocities.filter(
            f"attempted_at >= first AND velocity_1hr >= {VELOCITY_ALERT_THRESHOLD}"
        ).drop("first")
        append_idempotently(self._alerts, alerts, label)
