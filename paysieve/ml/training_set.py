"""Build a scaled, class-balanced training split and an unmodified test split from the ledger.

Sender profiles and category codes are computed over all payments before the split; they do not use the label.
The scaler is fitted, and oversampling is applied, on training rows only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.vectors import FEATURES_COLUMN, array_from_sql, unpack_features
from paysieve.ml.features import FeatureLookups, feature_matrix
from paysieve.ml.scaling import Scaler, feature_moments
from paysieve.ml.smote import ClassCounts, generate_synthetic_rows
from paysieve.operators.frames import ensure_parallelism
from paysieve.operators.sampling import SEED, stratified_split
from paysieve.session import (
    Workspace,
    run_concurrently,
    materialize,
    releasing_shuffles,
)

# Examples are partitioned by data size, never by cluster size, so that fits are reproducible on any cluster.
# By default partitions have the minimum size until there are WIDE_FIT_TASKS of them, and then grow up to the maximum.
BYTES_PER_EXAMPLE = 200
TASK_BYTES_RANGE = (4 << 20, 128 << 20)
WIDE_FIT_TASKS = 2048

# Above this many examples, fits only compute counts and sums, so they do not need a deterministic row order.
MAX_ORDERED_EXAMPLES = 250_000

PARENT_ID_COLUMNS = ("base_id", "neighbour_id")


@dataclass(frozen=True)
class TrainingExamples:
    """Classifier training data: ``row_id``, ``is_fraud``, ``weight`` and the scaled feature vector.

    Synthetic rows also carry their parent IDs, ``base_id`` and ``neighbour_id``. The weights sum to the row count.
    """

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        counts: ClassCounts,
        class_weights: bool = True,
        task_bytes: int | None = None,
    ) -> TrainingExamples:
        """Add weights to ``rows``, repartition to about ``task_bytes`` per partition, and sort within partitions.

        Seeded fits depend on this deterministic order. With ``class_weights`` both classes have the same total
        weight; otherwise every row has weight 1.
        """
        partitioned_df = _with_class_weights(rows, counts, class_weights).repartition(
            count_fit_tasks(counts.total, task_bytes), "row_id"
        )
        return cls(materialize(partitioned_df.sortWithinPartitions("row_id")), counts)

    def hold_out(self, seed: int) -> tuple[TrainingExamples, TrainingExamples]:
        """Hold out 20% of the real payments and return ``(train, holdout)``, each with balanced class weights.

        Synthetic rows with a held-out parent are dropped to prevent leakage.
        """
        is_real = F.col("base_id").isNull()
        split = stratified_split(
            self.rows.filter(is_real), "row_id", "is_fraud", seed=seed
        )
        base_split, neighbour_split = (
            split.side_of(F.coalesce(parent_col, "row_id"))
            for parent_col in PARENT_ID_COLUMNS
        )
        train_df = self.rows.filter(
            (base_split == "train") & (neighbour_split == "train")
        )

        def with_balanced_weights(
            rows: DataFrame, counts: ClassCounts
        ) -> TrainingExamples:
            return TrainingExamples(
                rows.withColumn("weight", _balanced_class_weight(counts)), counts
            )

        holdout = with_balanced_weights(
            self.rows.filter(is_real & (split.side == "test")),
            ClassCounts(*split.test_rows.values()),
        )
        return with_balanced_weights(train_df, ClassCounts.of(train_df)), holdout

    def in_few_tasks(self) -> TrainingExamples:
        """Coalesce into large partitions, a multiple of the core count, to cut task overhead in aggregation passes."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(
            count_fit_tasks(self.counts.total, max(TASK_BYTES_RANGE)) / num_cores
        )
        return TrainingExamples(self.rows.coalesce(num_waves * num_cores), self.counts)

    def for_mllib(self) -> DataFrame:
        """Return the ``label``, ``weight`` and ``features`` columns that MLlib estimators expect."""
        features = array_to_vector(F.col(FEATURES_COLUMN)).alias("features")
        return self.rows.select(F.col("is_fraud").alias("label"), "weight", features)


def count_fit_tasks(num_examples: int, task_bytes: int | None = None) -> int:
    """Return the number of tasks to use when fitting on ``num_examples`` rows."""
    total_bytes, (min_bytes, max_bytes) = (
        num_examples * BYTES_PER_EXAMPLE,
        TASK_BYTES_RANGE,
    )
    return max(
        2,
        math.ceil(
            total_bytes
            / (
                task_bytes
                or min(max(total_bytes / WIDE_FIT_TASKS, min_bytes), max_bytes)
            )
        ),
    )


def _with_class_weights(
    rows: DataFrame, counts: ClassCounts, class_weights: bool = True
) -> DataFrame:
    if not (counts.legit and counts.fraud):
        raise ValueError(
            f"Fitting a classifier needs payments of both classes, but got {counts}."
        )
    weight = _balanced_class_weight(counts) if class_weights else F.lit(1.0)
    parent_cols = [
        name if name in rows.columns else F.lit(None).cast("string").alias(name)
        for name in PARENT_ID_COLUMNS
    ]
    return rows.select(
        "row_id", *parent_cols, "is_fraud", weight.alias("weight"), FEATURES_COLUMN
    )


def _balanced_class_weight(counts: ClassCounts) -> Column:
    return (
        counts.total
        / 2
        / F.when(F.col("is_fraud") == 1, counts.fraud).otherwise(counts.legit)
    )


@dataclass(frozen=True)
class TrainingSplit:
    """The scaled training rows, the scaler fitted on them, and the synthetic rows that balance their classes."""

    scaler: Scaler
    real: DataFrame
    synthetic: DataFrame
    real_counts: ClassCounts
    lookups: FeatureLookups | None

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        seed: int = SEED,
        lookups: FeatureLookups | None = None,
    ) -> TrainingSplit:
        """Scale and oversample rows of a staged feature matrix; its ``lookups`` are passed through to the models."""
        moments, *label_counts = features_df.agg(
            feature_moments(), *ClassCounts.aggregates()
        ).first()
        scaler = Scaler.of(moments)
        counts = ClassCounts(*label_counts)
        real_df = scale_features(features_df, scaler)
        synthetic_df = generate_synthetic_rows(real_df, counts, seed=seed)
        synthetic_with_ids_df = synthetic_df.withColumn(
            "row_id", F.concat(F.lit("SYN"), "synthetic_no")
        ).drop("synthetic_no", "gap")
        return cls(
            scaler,
            real_df.withColumnRenamed("transaction_id", "row_id"),
            synthetic_with_ids_df,
            counts,
            lookups,
        )

    def balanced_examples(self, task_bytes: int | None = None) -> TrainingExamples:
        """Return the union of the real and synthetic rows as training examples."""
        return TrainingExamples.of(
            self._balanced_rows(), self.real_counts.balanced(), task_bytes=task_bytes
        )

    @contextmanager
    def staged_examples(
        self, task_bytes: int | None = None
    ) -> Iterator[TrainingExamples]:
        """Yield the rows of :meth:`balanced_examples` for use by fits inside a ``with`` block.

        Large inputs skip the shuffle unless ``task_bytes`` is set. They are staged until the block exits with one
        column per feature, which compresses low-cardinality features to a few bits per row.
        """
        spark = self.real.sparkSession
        counts = self.real_counts.balanced()
        if task_bytes or counts.total <= MAX_ORDERED_EXAMPLES:
            yield self.balanced_examples(task_bytes)
            return
        feature_cols = [f"feature_{i}" for i in range(len(self.scaler.features))]
        wide_df = (
            _with_class_weights(self._balanced_rows(), counts)
            .select("*", *unpack_features(feature_cols))
            .drop(FEATURES_COLUMN)
        )
        with Workspace(spark, "examples") as workspace, releasing_shuffles(spark):
            yield TrainingExamples(
                workspace.stage(wide_df)
                .withColumn(FEATURES_COLUMN, array_from_sql(feature_cols))
                .drop(*feature_cols),
                counts,
            )

    def _balanced_rows(self) -> DataFrame:
        return self.real.unionByName(self.synthetic, allowMissingColumns=True)

    def real_examples(self, class_weights: bool) -> TrainingExamples:
        """Return only the real rows as training examples."""
        return TrainingExamples.of(self.real, self.real_counts, class_weights)


@dataclass(frozen=True)
class TrainingSet:
    """The unscaled features and ``split`` of every payment, and the training split built from them."""

    features: DataFrame
    train: TrainingSplit

    @classmethod
    def of(
        cls, payments: DataFrame, seed: int = SEED, workspace: Workspace | None = None
    ) -> TrainingSet:
        """Compute the features, split 80/20, then scale and balance the training split."""
        features_df, lookups = split_features(payments, seed, workspace)
        return cls(
            features_df,
            TrainingSplit.of(
                features_df.filter(F.col("split") == "train"), seed, lookups
            ),
        )

    @property
    def test(self) -> DataFrame:
        """The test split, unscaled, as a model bundle expects it."""
        return self.features.filter(F.col("split") == "test")

    def scaled_rows(self) -> DataFrame:
        """Return the train, test and synthetic rows, tagged by ``origin`` and all scaled with the training scaler."""
        test_df = scale_features(self.test, self.train.scaler).withColumnRenamed(
            "transaction_id", "row_id"
        )
        return (
            self.train.real.withColumn("origin", F.lit("train"))
            .unionByName(test_df.withColumn("origin", F.lit("test")))
            .unionByName(
                self.train.synthetic.withColumn("origin", F.lit("synthetic")),
                allowMissingColumns=True,
            )
        )


def scale_features(features_df: DataFrame, scaler: Scaler) -> DataFrame:
    """Return ``transaction_id``, ``is_fraud`` and the scaled feature vector."""
    return features_df.select(
        "transaction_id", "is_fraud", scaler.vector().alias(FEATURES_COLUMN)
    )


def stage_features(
    payments: DataFrame,
    lookups: FeatureLookups | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build the feature matrix and write it once, since training makes many passes over it."""
    workspace = workspace or Workspace(payments.sparkSession, "features")
    return workspace.stage(
        feature_matrix(
            ensure_parallelism(payments), lookups or FeatureLookups.fit(payments)
        )
    )


def scale_ledger(payments: DataFrame) -> tuple[DataFrame, Scaler]:
    """Fit a scaler on all payments, without a train/test split, and return the scaled rows and the scaler."""
    features_df = stage_features(payments)
    scaler = Scaler.fit(features_df)
    return scale_features(features_df, scaler), scaler


def split_features(
    payments: DataFrame, seed: int = SEED, workspace: Workspace | None = None
) -> tuple[DataFrame, FeatureLookups]:
    """Return the staged feature matrix with a ``split`` column (``train`` or ``test``) and the lookups used to build it."""

    def build_features() -> tuple[DataFrame, FeatureLookups]:
        lookups = FeatureLookups.fit(payments)
        return stage_features(payments, lookups, workspace), lookups

    steps = [
        build_features,
        lambda: stratified_split(payments, "transaction_id", "is_fraud", seed=seed),
    ]
    with releasing_shuffles(payments.sparkSession):
        (features_df, lookups), split = run_concurrently(payments.sparkSession, steps)
    return features_df.withColumn("split", split.side), lookups
