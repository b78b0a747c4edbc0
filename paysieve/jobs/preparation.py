"""Persist the training set so that models can be fitted later or in another system."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.vectors import unpack_features
from paysieve.ml.scaling import Scaler
from paysieve.ml.smote import ClassCounts
from paysieve.ml.training_set import TrainingSet
from paysieve.operators.sampling import SEED
from paysieve.session import run_concurrently
from paysieve.sources import files
from paysieve.sources.store import CommitLog

SCALER_FILE = "scaler.json"
CLASS_COUNTS_FILE = "class_counts.json"


@dataclass(frozen=True)
class PreparedDataset:
    """Published train and test splits, their shared scaler, and training class counts before and after balancing."""

    train: DataFrame
    test: DataFrame
    scaler: Scaler
    before_balancing: ClassCounts
    after_balancing: ClassCounts

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> PreparedDataset:
        """Load the latest training set published at ``location``."""
        folder = CommitLog(spark, location).latest().path
        counts_by_stage = files.read_json(spark, f"{folder}/{CLASS_COUNTS_FILE}")
        train = spark.read.parquet(f"{folder}/train")
        return cls(
            train,
            spark.read.schema(train.schema).parquet(f"{folder}/test"),
            Scaler.read(spark, f"{folder}/{SCALER_FILE}"),
            **{
                stage: ClassCounts(**counts)
                for stage, counts in counts_by_stage.items()
            },
        )


def publish_training_set(payments: DataFrame, location: str, seed: int = SEED) -> str:
    """Atomically publish ``train`` and ``test`` with the scaler and class counts, and return the output folder.

    Each row has ``row_id, origin, is_fraud, base_id, neighbour_id`` and one column per scaled feature.
    """
    spark = payments.sparkSession
    training_set = TrainingSet.of(payments, seed)
    scaler = training_set.train.scaler
    counts = training_set.train.real_counts
    metadata_cols = ["row_id", "origin", "is_fraud", "base_id", "neighbour_id"]
    scaled = training_set.scaled_rows().select(
        *metadata_cols, *unpack_features(scaler.features)
    )
    splits = {
        "train": scaled.filter("origin != 'test'"),
        "test": scaled.filter("origin = 'test'"),
    }
    with CommitLog(spark, location).new_version() as folder:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in splits.items()
            ],
        )
        scaler.write(spark, f"{folder}/{SCALER_FILE}")
        counts_by_stage = {
            "before_balancing": asdict(counts),
            "after_balancing": asdict(counts.balanced()),
        }
        files.write_json(spark, f"{folder}/{CLASS_COUNTS_FILE}", counts_by_stage)
    return folder
