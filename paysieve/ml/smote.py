"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002), by joining seeded random draws to neighbour pairs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.vectors import FEATURES_COLUMN, array_from_sql
from paysieve.operators.lookup import fits_broadcast, estimate_row_bytes
from paysieve.operators.neighbours import EXACT, nearest_neighbours
from paysieve.operators.ordering import with_row_number
from paysieve.operators.sampling import SEED, seeded_hash, uniform
from paysieve.session import run_concurrently, materialize, releasing_shuffles

logger = logging.getLogger(__name__)

NUM_NEIGHBOURS = 5
DRAWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ClassCounts:
    """The number of rows in each class."""

    legit: int
    fraud: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the rows by ``is_fraud``."""
        return cls(*df.agg(*cls.aggregates()).first())

    @staticmethod
    def aggregates() -> list[Column]:
        """Return the aggregate expressions for the legitimate and fraud counts."""
        return [F.count_if(F.col("is_fraud") == label) for label in (0, 1)]

    @property
    def total(self) -> int:
        """The total row count."""
        return self.legit + self.fraud

    @property
    def minority_label(self) -> int:
        """The label of the minority class; fraud on a tie."""
        return int(self.fraud <= self.legit)

    def balanced(self) -> ClassCounts:
        """Return the counts after oversampling the minority class to match the majority."""
        return ClassCounts(max(self.legit, self.fraud), max(self.legit, self.fraud))


def select_minority_rows(df: DataFrame, counts: ClassCounts) -> DataFrame:
    """Materialise the ``transaction_id`` and feature vector of every minority-class row."""
    return materialize(
        df.filter(F.col("is_fraud") == counts.minority_label).select(
            "transaction_id", FEATURES_COLUMN
        )
    )


def find_minority_neighbours(
    df: DataFrame, search_effort: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Find each minority row's five nearest neighbours among the other minority rows."""
    minority_df = select_minority_rows(df, ClassCounts.of(df))
    return nearest_neighbours(
        minority_df, "transaction_id", NUM_NEIGHBOURS, search_effort, seed
    )


def generate_synthetic_rows(
    df: DataFrame, counts: ClassCounts, search_effort: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Generate enough synthetic minority rows to balance ``df``, given its class ``counts``.

    Returns ``synthetic_no, is_fraud, base_id, neighbour_id, gap`` and the feature vector, which is interpolated
    by the fraction ``gap`` from a uniformly sampled minority row towards one of its five nearest neighbours.
    """
    spark = df.sparkSession
    minority_count = min(counts.legit, counts.fraud)
    if minority_count <= NUM_NEIGHBOURS:
        raise ValueError(
            f"Oversampling needs at least {NUM_NEIGHBOURS + 1} minority payments, but got {minority_count}."
        )
    logger.info(
        "Class counts before balancing: %s; after: %s", counts, counts.balanced()
    )

    minority_df = select_minority_rows(df, counts)
    # The low-order bits of scaled values depend on summation order. Round to float so reruns break ties the same way.
    rounded_df = minority_df.withColumn(
        FEATURES_COLUMN,
        F.col(FEATURES_COLUMN).cast("array<float>").cast("array<double>"),
    )
    with releasing_shuffles(spark):
        neighbours_df, numbered_df, (max_row_bytes, num_features) = run_concurrently(
            spark,
            [
                lambda: nearest_neighbours(
                    rounded_df, "transaction_id", NUM_NEIGHBOURS, search_effort, seed
                ),
                lambda: with_row_number(
                    minority_df, "base_no", order_by=["transaction_id"]
                ),
                lambda: minority_df.agg(
                    F.max(estimate_row_bytes(minority_df)),
                    F.max(F.size(FEATURES_COLUMN)),
                ).first(),
            ],
        )
        pairs_df = materialize(
            _build_neighbour_pairs(numbered_df, neighbours_df, minority_df)
        )

    num_synthetic = counts.total - 2 * minority_count
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_synthetic // DRAWS_PER_TASK
    )
    draws_df = spark.range(1, num_synthetic + 1, numPartitions=num_partitions).select(
        F.col("id").alias("synthetic_no"),
        (seeded_hash("id", seed, "segment") % (minority_count * NUM_NEIGHBOURS)).alias(
            "segment_no"
        ),
        uniform("id", seed, "gap").alias("gap"),
    )
    interpolated = array_from_sql(
        f"base[{i}] + gap * (neighbour[{i}] - base[{i}])" for i in range(num_features)
    )
    # The join key is uniformly distributed, so a shuffle join is not skewed when the pairs are too large to broadcast.
    can_broadcast = fits_broadcast(
        spark, minority_count * NUM_NEIGHBOURS * 2 * max_row_bytes
    )
    return draws_df.join(
        F.broadcast(pairs_df) if can_broadcast else pairs_df, "segment_no"
    ).select(
        "synthetic_no",
        F.lit(counts.minority_label).alias("is_fraud"),
        "base_id",
        "neighbour_id",
        "gap",
        interpolated.alias(FEATURES_COLUMN),
    )


def _build_neighbour_pairs(
    numbered_df: DataFrame, neighbours_df: DataFrame, minority_df: DataFrame
) -> DataFrame:
    """Return the IDs and vectors of every (minority row, neighbour) pair, numbered consecutively from 0."""
    neighbour_vectors_df = minority_df.toDF("neighbour_id", "neighbour")
    return (
        neighbours_df.join(numbered_df, "transaction_id")
        .join(neighbour_vectors_df, "neighbour_id")
        .select(
            (
                (F.col("base_no") - 1) * NUM_NEIGHBOURS + F.col("neighbour_rank") - 1
            ).alias("segment_no"),
            F.col("transaction_id").alias("base_id"),
            F.col(FEATURES_COLUMN).alias("base"),
            "neighbour_id",
            "neighbour",
        )
    )
