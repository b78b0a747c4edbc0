"""Input table schemas and the model feature order."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENTS = _build_schema(
    transaction_id=TEXT,
    txn_ts=TIME,
    sender_upi=TEXT,
    receiver_upi=TEXT,
    amount=DOUBLE,
    bank=TEXT,
    category=TEXT,
    hour_of_day=INT,
    is_weekend=INT,
    new_device=INT,
    location_mismatch=INT,
    velocity_1hr=INT,
    prior_fraud_flag=INT,
    failure_count_24hr=INT,
    is_fraud=INT,
)
PAYMENT_DATASET = StructType(
    [*PAYMENTS, *_build_schema(sender_upi_valid=INT, receiver_upi_valid=INT)]
)
PAYMENT_LINES = _build_schema(
    line_id=LONG, file_name=TEXT, delivered_at=TIME, raw_line=TEXT
)
PAYMENT_ATTEMPTS = _build_schema(
    attempt_id=LONG,
    attempted_at=TIME,
    received_at=TIME,
    sender_upi=TEXT,
    receiver_upi=TEXT,
    amount=DOUBLE,
    outcome=TEXT,
    new_device=INT,
    location_mismatch=INT,
    is_fraud=INT,
)
SCORE_REQUESTS = _build_schema(request_id=LONG, received_at=TIME, payload=TEXT)
REQUEST_FILES = _build_schema(file_id=LONG, received_at=TIME, json_text=TEXT)
PREDICTIONS = _build_schema(
    transaction_id=TEXT,
    fraud_probability=DOUBLE,
    predicted_fraud=INT,
    model_used=TEXT,
    scored_at=TIME,
)
LABEL_ARRIVALS = _build_schema(notice_id=LONG, transaction_id=TEXT, labelled_at=TIME)

TABLES = {
    "payments": PAYMENTS,
    "payment_lines": PAYMENT_LINES,
    "payment_attempts": PAYMENT_ATTEMPTS,
    "score_requests": SCORE_REQUESTS,
    "request_files": REQUEST_FILES,
    "predictions": PREDICTIONS,
    "label_arrivals": LABEL_ARRIVALS,
}

# Columns that every payment dataset must contain.
REQUIRED_COLUMNS = (
    "transaction_id",
    "txn_ts",
    "sender_upi",
    "receiver_upi",
    "amount",
    "hour_of_day",
    "is_fraud",
)

# Risk signals reported by the bank with each payment.
SIGNAL_COLUMNS = (
    "is_weekend",
    "new_device",
    "location_mismatch",
    "velocity_1hr",
    "prior_fraud_flag",
    "failure_count_24hr",
)

# Model input columns, in feature vector order.
FEATURES = (
    "amount",
    "hour_of_day",
    *SIGNAL_COLUMNS,
    "sender_upi_valid",
    "receiver_upi_valid",
    "log_amount",
    "is_micro_txn",
    "is_high_value",
    "is_late_night",
    "suspicious_upi_pattern",
    "numeric_heavy_upi",
    "risk_score",
    "rfm_total",
    "risk_segment_enc",
    "bank_enc",
    "category_enc",
)

# Sentinel for requests without a transaction id; it never matches a real payment.
NO_TRANSACTION_ID = "N/A"

# Classifier names, in tie-breaking order.
LOGISTIC, FOREST, SVM = MODEL_NAMES = ("Logistic Regression", "Random Forest", "SVM")
