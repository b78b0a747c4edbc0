"""Streaming totals of payments and predictions, built on the same aggregations as the batch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.analytics.evaluation import risk_label_counts
from paysieve.analytics.reports import daily_totals, fraud_trend
from paysieve.analytics.senders import sender_totals
from paysieve.functions.numbers import from_cents
from paysieve.streaming.runner import AggregationJob


class FraudTrend(AggregationJob):
    """Daily payment and fraud totals. A late payment updates the totals for its transaction date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, ["txn_date"])

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``payments``."""
        return self._start(daily_totals(payments), interval)

    def trend(self) -> DataFrame:
        """Return the rolling fraud rate and running totals, computed on read so late updates reach later dates."""
        return fraud_trend(self.read())


class SenderTotals(AggregationJob):
    """Payment totals, fraud totals and latest payment time per sender."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, ["sender_upi"])

    def start(self, payments: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``payments``."""
        totals = sender_totals(payments).select(
            "sender_upi",
            "txn_count",
            "fraud_count",
            from_cents("total_cents").alias("total_amount"),
            from_cents("fraud_cents").alias("fraud_amount"),
            "last_txn_ts",
        )
        return self._start(totals, interval)


class RiskLabelCounts(AggregationJob):
    """Counts of HIGH, MEDIUM and LOW risk predictions per model and scoring date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, ["model_used", "score_date"])

    def start(
        self, predictions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on logged ``predictions``."""
        counts = risk_label_counts(
            predictions, "model_used", F.to_date("scored_at").alias("score_date")
        )
        return self._start(counts, interval)
