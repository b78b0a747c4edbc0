"""Random forest classifier, trained on all rows and scored from a flat node table.

MLlib trains the trees as a few independent *subforests* running concurrently, which keeps the cluster busy between
the levels of any one subforest. Each subforest caches its own copy of the examples, so for large training sets
:mod:`~paysieve.ml.binned_trees` applies the same algorithm and hyperparameters to one compact table instead.

Scoring traverses NumPy arrays, because MLlib's own model is a graph of several hundred thousand objects that
every task would have to deserialize. Tree count and depth bound the table's size regardless of the data:
200 full trees of depth 15 take 370 MB.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix
from paysieve.functions.numbers import flag, share
from paysieve.functions.vectors import FEATURES_COLUMN
from paysieve.ml.binned_trees import train_trees
from paysieve.ml.training_set import TASK_BYTES_RANGE, TrainingExamples, count_fit_tasks
from paysieve.operators.frames import union_all
from paysieve.operators.sampling import SEED
from paysieve.schemas import FEATURES, FOREST
from paysieve.session import Workspace, run_concurrently, materialize

TREES_PER_SUBFOREST = 25

# Each subforest caches about 400 bytes per example and spills to disk; at this limit, 200 trees use 800 MB.
MAX_CACHED_EXAMPLES = 250_000

# Limit on a forest's worst-case node count. At 28 bytes per node, the broadcast stays under 1 GB.
MAX_NODES = 1 << 25

# MLlib seeds each partition's bootstrap with the seed plus the partition index, so subforest seeds must be far apart.
SUBFOREST_SEED_STRIDE = 1 << 32


@dataclass(frozen=True)
class ForestModel:
    """A random forest stored as one row per node: ``tree, node, feature, threshold, left, right, fraud_share, gain``.

    A row goes left when its feature is at most the threshold. A leaf is its own left and right child.
    """

    name: ClassVar[str] = FOREST

    nodes: DataFrame

    @classmethod
    def fit(
        cls,
        examples: TrainingExamples,
        trees: int = 200,
        max_depth: int = 15,
        min_leaf_rows: int = 4,
        features_per_split: int = 4,
        seed: int = SEED,
    ) -> ForestModel:
        """Train each tree on its own bootstrap sample of the full training set."""
        if trees * 2 ** (max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"{trees} trees of depth {max_depth} could outgrow the {MAX_NODES} nodes a scorer holds."
            )
        if examples.counts.total > MAX_CACHED_EXAMPLES:
            return cls(
                train_trees(
                    examples, trees, max_depth, min_leaf_rows, features_per_split, seed
                )
            )
        tree_offsets = range(0, trees, TREES_PER_SUBFOREST)
        num_tasks = count_subforest_tasks(
            examples.counts.total,
            examples.rows.rdd.getNumPartitions(),
            len(tree_offsets),
        )
        spark = examples.rows.sparkSession
        train_df = cluster_similar_rows(examples, num_tasks).for_mllib()

        def fit_subforest(tree_offset: int, folder: str) -> DataFrame:
            estimator = RandomForestClassifier(
                weightCol="weight",
                numTrees=min(TREES_PER_SUBFOREST, trees - tree_offset),
                maxDepth=max_depth,
                minInstancesPerNode=min_leaf_rows,
                featureSubsetStrategy=str(features_per_split),
                cacheNodeIds=True,
                seed=seed + tree_offset * SUBFOREST_SEED_STRIDE,
            )
            estimator.fit(train_df).save(folder)
            return _to_node_table(spark.read.parquet(f"{folder}/data"), tree_offset)

        with Workspace(spark, "groves") as workspace:
            steps = [
                partial(fit_subforest, offset, workspace.new_path())
                for offset in tree_offsets
            ]
            return cls(materialize(union_all(run_concurrently(spark, steps))))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` (the leaf fraud share averaged over all trees) and ``predicted_fraud``."""
        forest_broadcast = self._arrays

        @F.arrow_udf("double")
        def predict_probability(vectors: pa.Array) -> pa.Array:
            roots, feature, threshold, children, fraud_share = forest_broadcast.value
            matrix = to_matrix(vectors)
            values = matrix.ravel()
            row_offsets = np.arange(len(matrix)) * matrix.shape[1]
            probability_sums = np.zeros(len(matrix))
            for root in roots:
                node_ids = np.full(len(matrix), root)
                prev_ids = None
                while not np.array_equal(node_ids, prev_ids):
                    node_ids, prev_ids = (
                        children[
                            2 * node_ids
                            + (
                                values[row_offsets + feature[node_ids]]
                                > threshold[node_ids]
                            )
                        ],
                        node_ids,
                    )
                probability_sums += fraud_share[node_ids]
            return pa.array(probability_sums / len(roots))

        scored_df = rows.withColumn(
            "fraud_probability", predict_probability(FEATURES_COLUMN)
        )
        return scored_df.withColumn(
            "predicted_fraud", flag(F.col("fraud_probability") > 0.5)
        )

    @cached_property
    def _arrays(self) -> Broadcast[tuple[np.ndarray, ...]]:
        """The node table broadcast as flat arrays with forest-wide indices; a node's two children are adjacent."""
        table = (
            self.nodes.drop("gain")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        root_indices = np.arange(len(table)) - columns["node"]
        children = np.column_stack(
            [root_indices + columns["left"], root_indices + columns["right"]]
        ).astype(np.int32)
        arrays = (
            np.unique(root_indices),
            columns["feature"],
            columns["threshold"],
            children.ravel(),
            columns["fraud_share"],
        )
        return self.nodes.sparkSession.sparkContext.broadcast(arrays)

    def importances(self, features: Sequence[str] = FEATURES) -> DataFrame:
        """Return ``feature, importance, importance_rank`` by normalised impurity decrease, weighting trees equally."""
        gains_df = self.nodes.groupBy("tree", F.col("feature").alias("position")).agg(
            F.sum("gain").alias("gain")
        )
        share_in_tree = share("gain", F.sum("gain").over(Window.partitionBy("tree")))
        zero_gains_df = self.nodes.sparkSession.range(
            len(features), numPartitions=1
        ).selectExpr("int(id)", "0D")
        shares_df = gains_df.select("position", share_in_tree.alias("gain")).union(
            zero_gains_df
        )
        # One row per feature from here on, so the unpartitioned windows are cheap.
        totals_df = shares_df.groupBy("position").agg(F.sum("gain").alias("gain"))
        importances_df = totals_df.withColumn(
            "importance",
            F.round(share("gain", F.sum("gain").over(Window.partitionBy())), 5),
        )
        return importances_df.select(
            F.get(F.lit(list(features)), "position").alias("feature"),
            "importance",
            F.row_number()
            .over(Window.orderBy(F.desc("importance"), "position"))
            .alias("importance_rank"),
        ).orderBy("importance_rank")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model into a bundle's folder."""
        self.nodes.write.parquet(f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForestModel:
        """Read the model from a bundle's folder."""
        return cls(spark.read.parquet(f"{folder}/forest"))


def count_subforest_tasks(
    num_examples: int, num_tasks: int, num_subforests: int
) -> int:
    """Return each subforest's share of ``num_tasks``, increased if its tasks would exceed the maximum task size.

    At every level a task sends statistics for all open nodes, however few rows it holds, so small tasks are costly.
    """
    return min(
        num_tasks,
        max(
            math.ceil(num_tasks / num_subforests),
            count_fit_tasks(num_examples, max(TASK_BYTES_RANGE)),
        ),
    )


def cluster_similar_rows(
    examples: TrainingExamples, num_partitions: int
) -> TrainingExamples:
    """Repartition and sort the examples so that consecutive rows take the same branches, making training much faster."""
    partitioned_df = examples.rows.repartition(num_partitions, "row_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "is_fraud", F.col(FEATURES_COLUMN).try_cast("array<int>"), "row_id"
    )
    return TrainingExamples(
        materialize(sorted_df.select("is_fraud", "weight", FEATURES_COLUMN)),
        examples.counts,
    )


def _to_node_table(mllib_nodes_df: DataFrame, tree_offset: int) -> DataFrame:
    """Convert the nodes of a saved MLlib forest to the :class:`ForestModel` schema."""
    return mllib_nodes_df.select("treeID", "nodeData.*").selectExpr(
        f"treeID + {tree_offset} AS tree",
        "id AS node",
        "IF(leftChild < 0, 0, split.featureIndex) AS feature",
        "IF(leftChild < 0, 0, split.leftCategoriesOrThreshold[0]) AS threshold",
        "IF(leftChild < 0, id, leftChild) AS left",
        "IF(leftChild < 0, id, rightChild) AS right",
        "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])) AS fraud_share",
        "IF(leftChild < 0, 0, gain * (impurityStats[0] + impurityStats[1])) AS gain",
    )
