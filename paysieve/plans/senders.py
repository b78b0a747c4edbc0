"""Queries for sender segmentation and signals derived from sender history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import history, senders
from paysieve.jobs.upkeep import SenderProfiles, split_off_newest_month
from paysieve.session import scratch_folder
from paysieve.sources.tables import read_table

logger = logging.getLogger(__name__)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's recency, frequency and monetary value, plus the quartile scores and segment for models."""
    return senders.rfm_segments(read_table(spark, data_dir, "payments"))


def approx_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment senders using approximate quartile boundaries, and log the boundaries."""
    profiles, boundaries = senders.approx_rfm_segments(
        read_table(spark, data_dir, "payments")
    )
    logger.info("Quartile edges used: %s", boundaries)
    return profiles


def rfm_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RFM segments used in the report with those used by the models."""
    return senders.rfm_method_agreement(read_table(spark, data_dir, "payments"))


def refresh_sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sender profiles from payments before the latest month, then incrementally merge in that month."""
    backlog, latest_batch, month = split_off_newest_month(
        read_table(spark, data_dir, "payments"), "txn_ts"
    )
    profiles = SenderProfiles(spark, scratch_folder(spark, "sender-profiles"))
    profiles.refresh(backlog, f"before-{month}")
    profiles.refresh(latest_batch, month)
    return profiles.read()


def point_in_time_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sender's point-in-time RFM metrics as of just before each payment."""
    return history.point_in_time_rfm(read_table(spark, data_dir, "payments"))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sender's attempts in the one-hour window ending at each attempt."""
    return history.compute_history_signal(
        read_table(spark, data_dir, "payment_attempts"), "velocity_1hr"
    )


def sender_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sender's failures in the 24 hours before each attempt."""
    return history.compute_history_signal(
        read_table(spark, data_dir, "payment_attempts"), "failure_count_24hr"
    )


def sender_prior_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the sender had any fraud before each attempt."""
    return history.prior_fraud_flags(read_table(spark, data_dir, "payment_attempts"))


def attempt_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw attempt log with all signals and the rule-based risk score."""
    return history.attempt_risk_signals(read_table(spark, data_dir, "payment_attempts"))
