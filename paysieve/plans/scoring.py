"""Queries that parse, explain and score requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics.evaluation import review_predictions
from paysieve.functions.risk import explanation
from paysieve.functions.signals import FIELD_DEFAULTS, with_defaults, with_rule_features
from paysieve.jobs import publish, scoring
from paysieve.ml.bundle import ModelBundle
from paysieve.ml.features import FeatureLookups, feature_columns, feature_matrix
from paysieve.ml.scaling import feature_skew
from paysieve.ml.training_set import TrainingSet
from paysieve.operators.frames import ensure_parallelism
from paysieve.schemas import FEATURES, LOGISTIC
from paysieve.session import scratch_folder, stage_table
from paysieve.sources.locations import read_input
from paysieve.sources.request_json import (
    accepted,
    blank_unless_ok,
    parse_documents,
    parse_messages,
)
from paysieve.sources.tables import read_table


def published_model(spark: SparkSession, data_dir: str) -> str:
    """Train a logistic regression model on the payments, save it for the scoring queries and return its path."""
    path = scratch_folder(spark, "model")
    ModelBundle.fit(
        LOGISTIC, TrainingSet.of(read_table(spark, data_dir, "payments")).train
    ).save(spark, path)
    return path


def _load_published_lookups(spark: SparkSession, data_dir: str) -> FeatureLookups:
    path = scratch_folder(spark, "lookups")
    FeatureLookups.fit(read_table(spark, data_dir, "payments")).save(path)
    return FeatureLookups.load(spark, path)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, data_dir, "score_requests"))


def read_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON batch files into one typed row per request, with defaults applied."""
    requests = with_defaults(
        parse_documents(
            ensure_parallelism(read_table(spark, data_dir, "request_files"))
        )
    )
    return blank_unless_ok(
        requests.select("file_id", "request_no", "status", *FIELD_DEFAULTS),
        FIELD_DEFAULTS,
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and the 21 model input features for each individual request."""
    requests = with_rule_features(_read_requests(spark, data_dir))
    features = requests.select(
        "request_id", "status", "transaction_id", *feature_columns()
    )
    return blank_unless_ok(features, ["transaction_id", *FEATURES])


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable explanation of the fraud signals in each valid request."""
    requests = with_defaults(accepted(_read_requests(spark, data_dir)))
    return requests.select(
        "request_id", "transaction_id", explanation().alias("explanation")
    )


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sender profiles and categorical encodings as lookup tables and use them to fill missing request fields."""
    enriched = _load_published_lookups(spark, data_dir).enrich(
        accepted(_read_requests(spark, data_dir))
    )
    return enriched.select(
        "request_id",
        "known_sender",
        "rfm_total",
        "risk_segment_enc",
        "bank_enc",
        "category_enc",
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's training-serving skew between the payments table and the requests."""
    training_features = feature_matrix(read_table(spark, data_dir, "payments"))
    return feature_skew(
        training_features, with_rule_features(accepted(_read_requests(spark, data_dir)))
    )


def score_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch scoring job on the JSON files and return its output."""
    documents = read_table(spark, data_dir, "request_files")
    run = scoring.score_documents(
        documents, published_model(spark, data_dir), scratch_folder(spark, "scores")
    )
    return run.results.drop("scored_at")


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch scoring job on the individual requests and return its output."""
    messages = read_table(spark, data_dir, "score_requests")
    run = scoring.score_messages(
        messages, published_model(spark, data_dir), scratch_folder(spark, "scores")
    )
    return run.results.drop("scored_at")


def score_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the individual requests using looked-up sender profiles and categorical encodings instead of defaults."""
    model = scoring.load_scorer(spark, published_model(spark, data_dir), enrich=True)
    messages = read_table(spark, data_dir, "score_requests")
    return scoring.score_messages(
        messages, model, scratch_folder(spark, "scores")
    ).results.drop("scored_at")


def review_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the JSON files, reload the output, publish the false negatives and return the labelled predictions."""
    payments = read_table(spark, data_dir, "payments")
    output_dir = scratch_folder(spark, "scores")
    scoring.score_documents(
        read_table(spark, data_dir, "request_files"),
        published_model(spark, data_dir),
        output_dir,
    )
    predictions = stage_table(read_input(spark, output_dir), "predictions")
    publish.publish_reports(
        payments,
        predictions,
        scratch_folder(spark, "reports"),
        only=["false_negatives"],
    )
    return review_predictions(predictions, payments).selectExpr(
        "file_id",
        "int(request_no) AS request_no",
        "transaction_id",
        "amount",
        "sender_upi",
        "hour_of_day",
        "velocity_1hr",
        "actual_label",
        "predicted_label",
        "fraud_probability",
        "model_used",
        "missed",
    )


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a predictions table by scoring every payment, and return that table."""
    payments = read_table(spark, data_dir, "payments")
    predictions = scoring.backfill(
        payments, published_model(spark, data_dir), scratch_folder(spark, "predictions")
    )
    return predictions.drop("scored_at")
