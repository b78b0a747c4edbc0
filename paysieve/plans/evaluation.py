"""Queries that evaluate logged predictions against the ground-truth payment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics import evaluation
from paysieve.ml.calibration import platt_scaling
from paysieve.sources.tables import read_table


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_labels(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "payments"),
    )


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged probability to the HIGH, MEDIUM or LOW risk band."""
    return evaluation.risk_bands(read_table(spark, data_dir, "predictions"))


def risk_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged predictions in each risk band."""
    return evaluation.risk_label_counts(read_table(spark, data_dir, "predictions"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and the metrics derived from it."""
    return evaluation.classification_metrics(
        _read_labelled_predictions(spark, data_dir)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC."""
    return evaluation.roc_auc(_read_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and average precision, recall and F1."""
    return evaluation.classification_report(_read_labelled_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' key metrics and identify the model with the best F1."""
    return evaluation.model_comparison(_read_labelled_predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at every decision threshold from 0% to 100%."""
    return evaluation.threshold_sweep(_read_labelled_predictions(spark, data_dir))


def monthly_missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's false negatives and false positives by month and bank."""
    payments, predictions = (
        read_table(spark, data_dir, name) for name in ("payments", "predictions")
    )
    return evaluation.monthly_missed_fraud(payments, predictions)


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's approximate monthly ROC-AUC to monitor model drift."""
    return evaluation.approx_monthly_auc(_read_labelled_predictions(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Platt scaling sigmoid that maps each model's scores to calibrated fraud probabilities."""
    return platt_scaling(_read_labelled_predictions(spark, data_dir))
