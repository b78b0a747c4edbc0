"""Row-level payment features, shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import addresses
from paysieve.functions.numbers import flag
from paysieve.schemas import NO_TRANSACTION_ID

# Exclusive amount thresholds for micro and high-value payments, and the late-night hours (end exclusive).
MICRO_AMOUNT_THRESHOLD = 10
HIGH_AMOUNT_THRESHOLD = 40_000
NIGHT_START_HOUR = 23
NIGHT_END_HOUR = 4

# The weight of each signal in the rule-based risk score.
RISK_WEIGHTS = {
    "new_device": 2.0,
    "location_mismatch": 2.0,
    "prior_fraud_flag": 3.0,
    "failure_count_24hr": 0.5,
    "suspicious_upi_pattern": 1.5,
    "is_late_night": 1.0,
    "velocity_1hr": 0.3,
}

# All scorer input fields, with the default used when a field is missing or null.
FIELD_DEFAULTS = {
    "transaction_id": NO_TRANSACTION_ID,
    "sender_upi": "",
    "receiver_upi": "",
    "amount": 0.0,
    "hour_of_day": 12,
    "is_weekend": 0,
    "new_device": 0,
    "location_mismatch": 0,
    "velocity_1hr": 1,
    "prior_fraud_flag": 0,
    "failure_count_24hr": 0,
    "rfm_total": 6.0,
    "risk_segment_enc": 1,
    "bank_enc": 0,
    "category_enc": 0,
}


def time_features(timestamp_col: str) -> dict[str, Column]:
    """Derive ``hour_of_day`` and ``is_weekend`` for logs that only have a timestamp."""
    return {
        "hour_of_day": F.hour(timestamp_col),
        "is_weekend": flag(F.weekday(F.to_date(timestamp_col)) >= 5),
    }


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the scorer input fields and add any missing columns, using ``FIELD_DEFAULTS``."""
    existing_columns = set(df.columns)
    fill_values = {
        name: default
        for name, default in FIELD_DEFAULTS.items()
        if name in existing_columns
    }
    missing_columns = {
        name: F.lit(default)
        for name, default in FIELD_DEFAULTS.items()
        if name not in existing_columns
    }
    return (df.fillna(fill_values) if fill_values else df).withColumns(missing_columns)


def with_rule_features(df: DataFrame) -> DataFrame:
    """Apply the defaults, then add the address, amount and late-night features and ``risk_score``."""
    amount = F.col("amount")
    hour = F.col("hour_of_day")
    features_df = with_defaults(df).withColumns(
        {
            **addresses.validity_flags(),
            "log_amount": F.log1p(amount),
            "is_micro_txn": flag(amount < MICRO_AMOUNT_THRESHOLD),
            "is_high_value": flag(amount > HIGH_AMOUNT_THRESHOLD),
            "is_late_night": flag((hour < NIGHT_END_HOUR) | (hour >= NIGHT_START_HOUR)),
            **addresses.sender_flags(),
        }
    )
    weighted_sum_sql = " + ".join(
        f"{weight}D * {name}" for name, weight in RISK_WEIGHTS.items()
    )
    return features_df.withColumn("risk_score", F.expr(weighted_sum_sql))
