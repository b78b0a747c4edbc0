"""End-to-end pipeline: export, train, score the sample, and report false negatives."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.reports import false_negatives
from paysieve.jobs.exports import SAMPLE_FILE, export_dataset, export_sample
from paysieve.jobs.scoring import score_documents
from paysieve.jobs.training import STANDARD_RECIPES, train_and_select
from paysieve.ml.experiments import Recipe
from paysieve.session import Workspace
from paysieve.sources.json_output import read_sample_document
from paysieve.sources.payment_dataset import read_dataset
from paysieve.sources.request_json import read_documents
from paysieve.sources.store import Table

logger = logging.getLogger(__name__)


def run_train_score_review(
    payments: DataFrame, location: str, recipes: Mapping[str, Recipe] = STANDARD_RECIPES
) -> DataFrame:
    """Run any incomplete stages at ``location`` and return the prediction and label for each sampled payment.

    Stages share data only through committed outputs, so a rerun resumes after the last completed stage.
    The dataset's CSV files are gzipped because uncompressed they are several times the size of the ledger.
    """
    spark = payments.sparkSession
    dataset, sample, model, predictions, missed_fraud = (
        Table(spark, f"{location}/{name}")
        for name in ("dataset", "sample", "model", "predictions", "missed_fraud")
    )

    def get_sample_path() -> str:
        return f"{sample.latest().path}/{SAMPLE_FILE}"

    def train() -> None:
        with Workspace(spark, "dataset") as workspace:
            train_and_select(
                workspace.stage(read_dataset(spark, dataset.latest().path)),
                model.location,
                recipes,
            )

    def score() -> None:
        run = score_documents(
            read_documents(spark, get_sample_path()),
            model.location,
            f"{location}/scoring",
        )
        predictions.replace(run.results)

    stages = [
        (
            dataset,
            lambda: export_dataset(payments, dataset.location, compression="gzip"),
        ),
        (sample, lambda: export_sample(payments, sample.location)),
        (model, train),
        (predictions, score),
        (
            missed_fraud,
            lambda: missed_fraud.replace(false_negatives(payments, predictions.read())),
        ),
    ]
    for output, run_stage in stages:
        if output.exists():
            logger.info("Keeping the finished %s", output.location)
        else:
            run_stage()

    sample_index = read_sample_document(spark, get_sample_path()).select(
        "sample_no", "record_count"
    )
    scored = sample_index.join(
        predictions.read().withColumnRenamed("request_no", "sample_no"), "sample_no"
    )
    return scored.join(payments, "transaction_id").select(
        "sample_no",
        "record_count",
        "transaction_id",
        "amount",
        "is_fraud",
        "fraud_probability",
        "predicted_fraud",
        "model_used",
        F.expr("is_fraud = 1 AND predicted_fraud = 0").alias("missed"),
    )
