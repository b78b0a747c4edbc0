"""Queries for feature engineering and training set preparation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import addresses
from paysieve.functions.signals import with_rule_features
from paysieve.functions.times import timestamp_literal
from paysieve.functions.vectors import unpack_features
from paysieve.jobs.preparation import SCALER_FILE, PreparedDataset, publish_training_set
from paysieve.ml import features, smote
from paysieve.ml.training_set import scale_ledger
from paysieve.operators import sampling
from paysieve.operators.neighbours import APPROXIMATE
from paysieve.schemas import FEATURES
from paysieve.session import scratch_folder
from paysieve.sources.tables import read_table

logger = logging.getLogger(__name__)


def address_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each payment's UPI addresses are valid and whether the sender address looks disposable."""
    flags = addresses.validity_flags() | addresses.sender_flags()
    return (
        read_table(spark, data_dir, "payments")
        .withColumns(flags)
        .select("transaction_id", *flags)
    )


def rule_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's amount features, late-night flag and rule-based risk score."""
    scored = with_rule_features(read_table(spark, data_dir, "payments"))
    return scored.select(
        "transaction_id",
        "log_amount",
        "is_micro_txn",
        "is_high_value",
        "is_late_night",
        "risk_score",
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each payment's bank and category."""
    payments = read_table(spark, data_dir, "payments").select(
        "transaction_id", *features.CATEGORICAL_FIELDS
    )
    return features.CategoryCodeLookup.fit(payments).attach(payments)


def enrich_from_earlier_profiles(
    spark: SparkSession, data_dir: str, profile_date: str = "2025-04-01"
) -> DataFrame:
    """Join each payment to its sender's profile as of ``profile_date``, using neutral defaults if there is none."""
    payments = read_table(spark, data_dir, "payments")
    profiles = features.SenderLookup.fit(
        payments.filter(F.col("txn_ts") < timestamp_literal(profile_date))
    )
    enriched = profiles.attach(payments.select("transaction_id", "sender_upi"))
    return enriched.select(
        "transaction_id", "has_profile", "rfm_total", "risk_segment", "risk_segment_enc"
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with defaults applied and all derived feature columns appended."""
    payments = read_table(spark, data_dir, "payments")
    derived = [name for name in FEATURES if name not in payments.columns]
    return (
        features.FeatureLookups.fit(payments)
        .engineer(payments)
        .select(*payments.columns, *derived, "risk_segment")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 features and the label for each payment."""
    return features.feature_matrix(read_table(spark, data_dir, "payments"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's assignment in the deterministic 80/20 train/test split and its class's test row count."""
    payments = read_table(spark, data_dir, "payments")
    split = sampling.stratified_split(payments, "transaction_id", "is_fraud")
    test_size = (
        F.when(F.col("is_fraud") == 1, split.test_rows[1])
        .otherwise(split.test_rows[0])
        .cast("long")
    )
    return payments.select(
        "transaction_id",
        "is_fraud",
        split.side.alias("split"),
        test_size.alias("class_test_rows"),
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features to zero mean and unit variance, save the scaler parameters and log their path."""
    scaled, scaler = scale_ledger(read_table(spark, data_dir, "payments"))
    path = f"{scratch_folder(spark, 'scaler')}/{SCALER_FILE}"
    scaler.write(spark, path)
    logger.info("Means and divisors are in %s", path)
    return scaled.select("transaction_id", *unpack_features(FEATURES), "is_fraud")


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each minority-class payment within that class."""
    scaled, _ = scale_ledger(read_table(spark, data_dir, "payments"))
    return smote.find_minority_neighbours(scaled)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`minority_neighbours` with a narrower search that may return a more distant neighbour."""
    scaled, _ = scale_ledger(read_table(spark, data_dir, "payments"))
    return smote.find_minority_neighbours(scaled, APPROXIMATE)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the synthetic SMOTE rows needed to balance the classes in the full payments table."""
    scaled, _ = scale_ledger(read_table(spark, data_dir, "payments"))
    synthetic = smote.generate_synthetic_rows(scaled, smote.ClassCounts.of(scaled))
    return synthetic.select(
        "synthetic_no",
        "is_fraud",
        "base_id",
        "neighbour_id",
        "gap",
        *unpack_features(FEATURES),
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training set and return its scaled train, synthetic and test rows."""
    path = scratch_folder(spark, "training-set")
    publish_training_set(read_table(spark, data_dir, "payments"), path)
    dataset = PreparedDataset.load(spark, path)
    return dataset.train.unionByName(dataset.test)
