"""Queries that run each streaming job over all currently available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.scoring import published_model
from paysieve.session import scratch_folder
from paysieve.sources.tables import stream_table
from paysieve.streaming.alerts import AnomalyAlerts, MissedFraudAlerts, VelocityAlerts
from paysieve.streaming.attempts import AttemptScorer
from paysieve.streaming.scoring import LiveScorer
from paysieve.streaming.totals import FraudTrend, RiskLabelCounts, SenderTotals


def stream_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payments stream into a daily fraud trend."""
    job = FraudTrend(spark, scratch_folder(spark, "fraud-trend"))
    job.start(stream_table(spark, data_dir, "payments")).awaitTermination()
    return job.trend()


def stream_sender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payments stream into totals per sender."""
    job = SenderTotals(spark, scratch_folder(spark, "sender-totals"))
    job.start(stream_table(spark, data_dir, "payments")).awaitTermination()
    return job.read()


def stream_risk_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the predictions stream into daily counts per model and risk band."""
    job = RiskLabelCounts(spark, scratch_folder(spark, "risk-label-counts"))
    job.start(stream_table(spark, data_dir, "predictions")).awaitTermination()
    return job.read()


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all anomaly alerts generated from the payments stream."""
    job = AnomalyAlerts(spark, scratch_folder(spark, "anomaly-alerts"))
    job.start(stream_table(spark, data_dir, "payments")).awaitTermination()
    return job.read()


def stream_missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect false negatives by joining the payments and predictions streams."""
    job = MissedFraudAlerts(spark, scratch_folder(spark, "missed-fraud"))
    payments, predictions = (
        stream_table(spark, data_dir, name) for name in ("payments", "predictions")
    )
    job.start(payments, predictions).awaitTermination()
    return job.read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of 15 or more attempts per hour in the attempts stream."""
    job = VelocityAlerts(spark, scratch_folder(spark, "velocity-alerts"))
    job.start(stream_table(spark, data_dir, "payment_attempts")).awaitTermination()
    return job.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming scoring job on the requests stream and return its output."""
    job = LiveScorer(
        spark, published_model(spark, data_dir), scratch_folder(spark, "live-scores")
    )
    job.start(stream_table(spark, data_dir, "score_requests")).awaitTermination()
    return job.results.read().drop("scored_at", "model_version")


def stream_score_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each gateway attempt using the sender history available at its arrival time."""
    job = AttemptScorer(
        spark, published_model(spark, data_dir), scratch_folder(spark, "attempt-scores")
    )
    job.start(
        stream_table(spark, data_dir, "payment_attempts", whole_backlog=True)
    ).awaitTermination()
    return job.read().drop("scored_at")
