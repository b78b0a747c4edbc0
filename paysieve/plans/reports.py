"""Queries for the standard fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import reports
from paysieve.jobs.publish import publish_reports
from paysieve.session import scratch_folder
from paysieve.sources.tables import read_table, register_tables


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize overall fraud by payment count and amount."""
    return reports.fraud_summary(read_table(spark, data_dir, "payments"))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the day in descending order of fraud rate."""
    return reports.fraud_by_hour(read_table(spark, data_dir, "payments"))


def high_risk_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50 senders from the top 5% by fraud amount."""
    return reports.high_risk_senders(read_table(spark, data_dir, "payments"))


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by day, with a seven-day rolling rate and running totals."""
    return reports.rolling_fraud_rate(read_table(spark, data_dir, "payments"))


def category_bank_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 category and bank combinations where fraud is most common."""
    return reports.category_bank_heatmap(read_table(spark, data_dir, "payments"))


def rfm_tile_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 senders by combined recency, frequency and monetary (RFM) score."""
    return reports.rfm_tile_leaders(read_table(spark, data_dir, "payments"))


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 largest payments with a suspicious sender, or with high velocity but no fraud label."""
    return reports.anomaly_flags(read_table(spark, data_dir, "payments"))


def false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions that classified a fraudulent payment as legitimate."""
    return reports.false_negatives(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "predictions"),
    )


def bank_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the banks by fraud losses."""
    return reports.bank_fraud_ranking(read_table(spark, data_dir, "payments"))


def publish_fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine reports from the registered tables and return their row counts and control totals."""
    register_tables(spark, data_dir, "payments", "predictions")
    return publish_reports(
        spark.table("payments"),
        spark.table("predictions"),
        scratch_folder(spark, "reports"),
    )
