"""Queries that support fraud investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import investigation
from paysieve.sources.tables import read_table


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's HIGH-risk payments in priority order, with the sender segment and risk explanation."""
    payments, predictions = (
        read_table(spark, data_dir, name) for name in ("payments", "predictions")
    )
    return investigation.review_queue(payments, predictions)


def behaviour_change_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find High-segment senders whose daily payment count and amount have both tripled."""
    return investigation.behaviour_change_review(
        read_table(spark, data_dir, "payments")
    )


def receiver_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that receive fraudulent payments, as candidate mule accounts."""
    return investigation.receiver_fraud_exposure(
        read_table(spark, data_dir, "payments")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of addresses linked by fraudulent payments."""
    return investigation.fraud_rings(read_table(spark, data_dir, "payments"))
