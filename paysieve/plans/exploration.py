"""Queries for exploratory analysis of payments and senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import exploration
from paysieve.analytics.maturity import label_maturity
from paysieve.analytics.senders import (
    quartile_profiles,
    sender_activity,
    with_rfm_metrics,
)
from paysieve.jobs import publish
from paysieve.session import scratch_folder
from paysieve.sources.tables import read_table


def transactions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five payments ordered by id."""
    return exploration.preview(read_table(spark, data_dir, "payments"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts and balanced class weights."""
    return exploration.class_balance(read_table(spark, data_dir, "payments"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of log amounts for each class."""
    return exploration.amount_histogram(read_table(spark, data_dir, "payments"))


def hourly_rate_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's fraud percentage with the overall percentage."""
    return exploration.hourly_rate_vs_overall(read_table(spark, data_dir, "payments"))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending categories in ascending order of fraud percentage."""
    return exploration.fraud_by_category(read_table(spark, data_dir, "payments"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the amount, the hour, five signals and the label."""
    return exploration.correlation_matrix(read_table(spark, data_dir, "payments"))


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for sender recency, frequency, monetary value and total RFM score."""
    return exploration.rfm_describe(
        quartile_profiles(sender_activity(read_table(spark, data_dir, "payments")))
    )


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of sender recency, frequency and monetary value."""
    return exploration.rfm_histograms(
        with_rfm_metrics(sender_activity(read_table(spark, data_dir, "payments")))
    )


def fraud_by_rfm_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud in the Low, Medium and High sender segments."""
    return exploration.fraud_by_rfm_segment(read_table(spark, data_dir, "payments"))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each explanation rule."""
    return exploration.rule_effectiveness(read_table(spark, data_dir, "payments"))


def approx_bank_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct address counts and amount quantiles by month, bank and class."""
    return exploration.approx_bank_month_profile(
        read_table(spark, data_dir, "payments")
    )


def publish_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight chart tables and return their row counts and control totals."""
    return publish.publish_exploration(
        read_table(spark, data_dir, "payments"), scratch_folder(spark, "exploration")
    )


def fraud_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's fraud had been labelled, by number of days elapsed."""
    return label_maturity(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "label_arrivals"),
    )
