"""File exports for downstream systems.

Each export commits a new version that supersedes the previous one; ``_current.json`` points to the current folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.evaluation import risk_bands
from paysieve.functions.risk import risk_label_count_aggs
from paysieve.functions.times import format_audit_timestamp
from paysieve.operators.sampling import SEED, balanced_sample
from paysieve.sources.json_output import (
    read_json_lines,
    write_json_lines,
    write_sample_document,
)
from paysieve.sources.payment_dataset import to_dataset, write_dataset
from paysieve.sources.store import CommitLog

SAMPLE_FILE = "sample.json"


def export_dataset(
    payments: DataFrame, location: str, compression: str | None = None
) -> str:
    """Export the ledger as a CSV dataset and return the output folder."""
    with CommitLog(payments.sparkSession, location).new_version() as folder:
        write_dataset(payments, folder, compression)
    return folder


def export_sample(
    payments: DataFrame, location: str, size: int = 1000, seed: int = SEED
) -> str:
    """Export a shuffled, class-balanced sample as a JSON document and return its path."""
    sample = balanced_sample(
        to_dataset(payments), "transaction_id", "is_fraud", size, seed
    )
    with CommitLog(payments.sparkSession, location).new_version() as folder:
        write_sample_document(sample, f"{folder}/{SAMPLE_FILE}")
    return f"{folder}/{SAMPLE_FILE}"


def export_predictions(predictions: DataFrame, location: str) -> DataFrame:
    """Export risk-banded scores to ``results`` and counts to ``summary``, partitioned by model; return the summary.

    Rows without a probability are skipped and counted. All other counts come from the written results.
    """
    spark = predictions.sparkSession
    banded = risk_bands(predictions)
    with CommitLog(spark, location).new_version() as folder:
        results = banded.filter(F.col("risk_label").isNotNull()).withColumn(
            "model", _safe_folder_name("model_used")
        )
        write_json_lines(results, f"{folder}/results", partition_by="model")

        written = read_json_lines(spark, f"{folder}/results", banded.schema)
        summary = (
            written.unionByName(banded.filter(F.col("risk_label").isNull()))
            .groupBy("model_used")
            .agg(
                *risk_label_count_aggs(),
                F.count_if(F.col("risk_label").isNull()).alias("skipped_count"),
            )
        )
        timestamped = summary.withColumns(
            {
                "scored_at": F.lit(format_audit_timestamp()),
                "model": _safe_folder_name("model_used"),
            }
        )
        write_json_lines(timestamped, f"{folder}/summary", partition_by="model")
    return read_json_lines(spark, f"{folder}/summary", summary.schema)


def _safe_folder_name(col_name: str) -> Column:
    """Build a readable, filesystem-safe name, with a hash suffix to avoid collisions between similar values."""
    slug = F.substring(F.regexp_replace(col_name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("_", slug, F.hex(F.xxhash64(col_name)))
