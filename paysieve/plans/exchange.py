"""Queries for data ingestion, validation, merges and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.analytics.quality import acceptance_checks, delivery_checks
from paysieve.jobs import exports
from paysieve.jobs.ingest import LandingZone, Ledger
from paysieve.jobs.upkeep import LatestPredictions, split_off_newest_month
from paysieve.schemas import PAYMENTS
from paysieve.session import scratch_folder
from paysieve.sources.json_output import read_sample_document
from paysieve.sources.payment_dataset import read_dataset
from paysieve.sources.tables import read_table, table_path


def ingest_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and return the ingestion status of each line."""
    landing_zone = LandingZone(spark, scratch_folder(spark, "landing"))
    landing_zone.ingest(read_table(spark, data_dir, "payment_lines"))
    return landing_zone.outcomes()


def validate_payment_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the payments table and on the raw CSV lines that have all their fields."""
    # Infer the schema from the files, since the declared schema would hide a missing column.
    payments = spark.read.parquet(table_path(data_dir, "payments"))
    raw_lines = read_table(spark, data_dir, "payment_lines")
    return acceptance_checks(payments, "payments").unionByName(
        delivery_checks(raw_lines, "payment_lines")
    )


def merge_payment_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge earlier deliveries, then the latest month's, into a copy of the payments table and return it."""
    ledger = Ledger(spark, scratch_folder(spark, "ledger"))
    ledger.start_from(read_table(spark, data_dir, "payments"))
    backlog, latest_batch, _ = split_off_newest_month(
        read_table(spark, data_dir, "payment_lines"), "delivered_at"
    )
    ledger.merge(backlog)
    ledger.merge(latest_batch)
    return ledger.read()


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert earlier predictions, then the latest month's, and return each model's current predictions."""
    store = LatestPredictions(spark, scratch_folder(spark, "latest-predictions"))
    backlog, latest_batch, _ = split_off_newest_month(
        read_table(spark, data_dir, "predictions"), "scored_at"
    )
    store.upsert(backlog)
    store.upsert(latest_batch)
    return store.current.read()


def export_payment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payments table as a CSV dataset and read it back."""
    output_dir = exports.export_dataset(
        read_table(spark, data_dir, "payments"), scratch_folder(spark, "dataset")
    )
    return read_dataset(spark, output_dir)


def export_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a class-balanced sample of 1,000 payments and return the exported records."""
    path = exports.export_sample(
        read_table(spark, data_dir, "payments"), scratch_folder(spark, "sample")
    )
    return read_sample_document(spark, path).select(
        "sample_no", "record_count", *PAYMENTS.names
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's logged predictions as JSON and return the totals per model."""
    return exports.export_predictions(
        read_table(spark, data_dir, "predictions"), scratch_folder(spark, "predictions")
    )
