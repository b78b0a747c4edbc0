"""Histogram-based random forest training on one compact table of binned examples shared by all trees.

The algorithm follows MLlib, which is based on PLANET (Panda et al., 2009): up to 32 bins per feature, a Poisson
bootstrap per tree, the best Gini split over a random feature subset per node, and merging of sibling leaves that
predict the same class. Unlike MLlib, it stores no state per tree and example. Each example takes one byte per
feature, and examples with identical bins and label are deduplicated into one row with a ``copies`` count.

Each tree level is one Spark job: tasks build class histograms by open node and bin, and the histograms are shuffled
by tree to select the splits. Only the trees themselves are collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix, matrix_to_list_array
from paysieve.functions.vectors import FEATURES_COLUMN
from paysieve.ml.training_set import TrainingExamples
from paysieve.operators.frames import union_all
from paysieve.operators.sampling import sample_rows
from paysieve.session import Workspace, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Both values match MLlib. Bin edges are computed from a sample and then applied to all examples.
NUM_BINS = 32
BIN_EDGE_SAMPLE_SIZE = 10_000

TASK_ROWS = 1 << 20
# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_ROWS = 1 << 14

# Rows with fewer copies than this draw their bootstrap count from a quantile lookup table, which is much faster.
COPY_COUNT_TABLE_SIZE = 32
NUM_QUANTILES = 1 << 16

# A row goes to node ``left`` if its bin is at most ``bin``, otherwise to ``left + 1``. A leaf points to itself.
_NODE_DTYPE = np.dtype(
    [
        ("feature", np.int16),
        ("bin", np.uint8),
        ("left", np.int32),
        ("counts", np.int64, 2),
    ]
)
_SPLITS_SCHEMA = "tree long, node long, feature long, bin long, counts array<long>"
_NODE_TABLE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, fraud_share double, gain double"

Batches = Iterator[pa.RecordBatch]


class _TreeParams(NamedTuple):
    edges: np.ndarray
    class_weights: np.ndarray
    min_leaf_rows: int
    features_per_split: int
    seed: int
    bootstrap: bool


class _Tree(NamedTuple):
    number: int
    nodes: np.ndarray
    open: np.ndarray

    def tried(self, rules: _TreeParams) -> np.ndarray:
        """Return the random subset of candidate split features for each open node."""
        random_keys = _make_rng(rules, 0, self.number, len(self.nodes)).random(
            (len(self.open), len(rules.edges))
        )
        return np.sort(random_keys.argsort(axis=1)[:, : rules.features_per_split])

    def with_splits(self, splits: pa.Table, rules: _TreeParams) -> _Tree:
        """Return the tree grown by one level. A new node is open if it is impure and has enough rows for two leaves."""
        if not len(splits):
            return self._replace(open=self.open[:0])
        counts = to_matrix(splits["counts"]).reshape(-1, 2, 2)
        node_ids, feature, split_bin = (
            splits[name].to_numpy() for name in ("node", "feature", "bin")
        )
        is_split = split_bin < NUM_BINS
        children = _leaves(len(self.nodes), counts[is_split].reshape(-1, 2))
        nodes = np.concatenate([self.nodes, children])
        (
            nodes["feature"][node_ids],
            nodes["bin"][node_ids],
            nodes["counts"][node_ids],
        ) = (feature, split_bin, counts.sum(axis=1))
        nodes["left"][node_ids[is_split]] = children["left"][::2]
        is_open = children["counts"].all(axis=1) & (
            children["counts"].sum(axis=1) >= 2 * rules.min_leaf_rows
        )
        return _Tree(self.number, nodes, children["left"][is_open])


def train_trees(
    examples: TrainingExamples,
    trees: int,
    max_depth: int,
    min_leaf_rows: int,
    features_per_split: int,
    seed: int,
    bootstrap: bool = True,
) -> DataFrame:
    """Train a forest and return the node table of a :class:`~paysieve.ml.forest.ForestModel`.

    The result does not depend on the input partitioning or the cluster.
    """
    spark = examples.rows.sparkSession
    examples = examples.in_few_tasks()
    weight_by_label = dict(
        examples.rows.groupBy("is_fraud").agg(F.max("weight")).collect()
    )
    class_weights = np.array([weight_by_label[0], weight_by_label[1]])
    rules = _TreeParams(
        _compute_bin_edges(examples, seed),
        class_weights,
        min_leaf_rows,
        features_per_split,
        seed,
        bootstrap,
    )
    blocks_df = _build_binned_blocks(examples.rows, rules.edges)
    forest = [
        _Tree(tree_id, _leaves(0, np.zeros((1, 2))), np.array([0]))
        for tree_id in range(trees)
    ]
    for _ in range(max_depth):
        if active_trees := [tree for tree in forest if len(tree.open)]:
            splits = _find_level_splits(blocks_df, active_trees, rules)
            offsets = np.searchsorted(splits["tree"].to_numpy(), np.arange(trees + 1))
            forest = [
                tree.with_splits(splits[start:end], rules)
                for tree, start, end in zip(forest, offsets, offsets[1:])
            ]
    forest_broadcast = _broadcast_trees(spark, forest)
    nodes_df = materialize(
        spark.range(trees).mapInArrow(
            partial(_build_node_rows, forest_broadcast, rules), _NODE_TABLE_SCHEMA
        )
    )
    forest_broadcast.unpersist()
    return nodes_df


def _broadcast_trees(spark: SparkSession, trees: list[_Tree]) -> Broadcast:
    """Broadcast the trees keyed by id, as plain tuples because broadcasts cannot pickle a class by value."""
    return spark.sparkContext.broadcast({tree.number: tuple(tree) for tree in trees})


def _make_rng(rules: _TreeParams, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([rules.seed % (1 << 64), *stream_key])


def _leaves(first_node_id: int, counts: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(counts), _NODE_DTYPE)
    leaves["bin"], leaves["left"], leaves["counts"] = (
        NUM_BINS,
        first_node_id + np.arange(len(counts)),
        counts,
    )
    return leaves


def _compute_bin_edges(examples: TrainingExamples, seed: int) -> np.ndarray:
    """Compute each feature's split thresholds from a sample, padded with infinity.

    Low-cardinality features get a threshold between each pair of adjacent values; the others use quantiles.
    """
    sample_df = sample_rows(
        examples.rows, "row_id", BIN_EDGE_SAMPLE_SIZE, examples.counts.total, seed
    )
    features = np.array([row[FEATURES_COLUMN] for row in sample_df.collect()]).T
    edges = np.full((len(features), NUM_BINS + 1), np.inf)
    for feature_edges, feature in zip(edges, features):
        values, counts = np.unique(feature, return_counts=True)
        cut_indices = range(len(values) - 1)
        if len(values) > NUM_BINS:
            scaled_cdf, cut_indices = counts.cumsum() * NUM_BINS / len(feature), []
            for i, midpoint in enumerate((scaled_cdf[:-1] + scaled_cdf[1:]) / 2):
                if midpoint > len(cut_indices) + 1:
                    cut_indices.append(i)
        feature_edges[: len(cut_indices)] = [
            values[i] / 2 + values[i + 1] / 2 for i in cut_indices
        ]
    return edges


def _build_binned_blocks(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """Bin and deduplicate the rows, then pack them into numbered blocks.

    ``bins`` is row-major, with one byte per feature followed by one byte for the label.
    """

    @F.arrow_udf("binary")
    def encode_bins(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        columns = [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, to_matrix(vectors).T)
        ]
        packed = pa.py_buffer(
            np.column_stack([*columns, labels.to_numpy()]).astype(np.uint8).tobytes()
        )
        return pa.Array.from_buffers(
            pa.binary(len(edges) + 1), len(labels), [None, packed]
        ).cast(pa.binary())

    def pack_blocks(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            for start in range(0, len(table), BLOCK_ROWS):
                block = table.slice(start, BLOCK_ROWS)
                block_id = (block["task"][0].as_py() << 32) + start
                bins = b"".join(block["bins"].to_numpy())
                copies = block["count"].to_numpy().tobytes()
                yield pa.record_batch(
                    {"block": [block_id], "bins": [bins], "copies": [copies]}
                )

    with Workspace(rows.sparkSession, "bins") as workspace:
        distinct_df = workspace.stage(
            rows.select(encode_bins(FEATURES_COLUMN, "is_fraud").alias("bins"))
            .groupBy("bins")
            .count()
        )
        partitioned_df = distinct_df.repartition(
            math.ceil(distinct_df.count() / TASK_ROWS), "bins"
        ).sortWithinPartitions("bins")
        with_task_df = partitioned_df.withColumn("task", F.spark_partition_id())
        return materialize(
            with_task_df.mapInArrow(
                pack_blocks, "block long, bins binary, copies binary"
            )
        )


def _find_level_splits(
    blocks_df: DataFrame, trees: list[_Tree], rules: _TreeParams
) -> pa.Table:
    """Find the best split for every open node.

    If the blocks have too few partitions to saturate the cluster, the work is also parallelized across trees.
    """
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    tree_ids = [tree.number for tree in trees]
    num_groups = min(
        len(trees),
        math.ceil(4 * num_cores / blocks_df.rdd.getNumPartitions()),
        num_cores,
    )
    forest = _broadcast_trees(blocks_df.sparkSession, trees)
    histograms_df = union_all(
        blocks_df.mapInArrow(
            partial(_count, forest, tree_ids[group::num_groups], rules),
            "tree long, gaps binary, counts binary",
        )
        for group in range(num_groups)
    )
    by_tree_df = histograms_df.repartition(
        min(len(trees), num_cores), "tree"
    ).sortWithinPartitions("tree")
    splits = by_tree_df.mapInArrow(
        partial(_select_best_splits, forest, rules), _SPLITS_SCHEMA
    ).toArrow()
    forest.destroy()
    return splits.sort_by([("tree", "ascending"), ("node", "ascending")])


def poisson_quantiles() -> np.ndarray:
    """Return concatenated Poisson quantile tables, one for each integer mean below :data:`COPY_COUNT_TABLE_SIZE`."""
    values = np.arange(4 * COPY_COUNT_TABLE_SIZE, dtype=np.uint8)
    tables = []
    for mean in range(COPY_COUNT_TABLE_SIZE):
        pmf = np.cumprod([math.exp(-mean), *(mean / values[1:])])
        tables.append(
            values.repeat(
                np.diff(np.rint(pmf.cumsum() * NUM_QUANTILES).astype(int), prepend=0)
            )
        )
    return np.concatenate(tables)


def bootstrap_counts(
    copies: np.ndarray, quantiles: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample each row's bootstrap count, equivalent to the sum of one Poisson(1) draw for each of its ``copies``."""
    quantile_indices = rng.integers(NUM_QUANTILES, size=len(copies), dtype=np.uint16)
    sample_counts = quantiles.take(
        copies * NUM_QUANTILES + quantile_indices, mode="clip"
    ).astype(np.int64)
    frequent_rows = np.flatnonzero(copies >= COPY_COUNT_TABLE_SIZE)
    sample_counts[frequent_rows] = rng.poisson(copies[frequent_rows])
    return sample_counts


def _count(
    forest: Broadcast, numbers: list[int], rules: _TreeParams, batches: Batches
) -> Batches:
    """Yield a sparse histogram per tree of the sampled rows by candidate feature, open node, bin and class.

    ``gaps`` holds the delta-encoded indices of the non-zero cells.
    """
    row_width = len(rules.edges) + 1
    quantiles = poisson_quantiles()
    blocks = [
        (
            row["block"],
            np.frombuffer(row["bins"], np.uint8),
            np.frombuffer(row["copies"], np.int64),
        )
        for batch in batches
        for row in batch.to_pylist()
    ]
    # Pack the label into the lowest bit of every bin, so that one byte identifies a row's histogram cell.
    blocks = [
        (
            block_id,
            2 * bins + bins[row_width - 1 :: row_width].repeat(row_width),
            copies,
        )
        for block_id, bins, copies in blocks
    ]
    for tree in (_Tree(*forest.value[tree_id]) for tree_id in numbers):
        feature, left = (
            tree.nodes[name].astype(np.intp) for name in ("feature", "left")
        )
        threshold = 2 * tree.nodes["bin"] + 1
        candidate_features = tree.tried(rules).T.copy()
        slot_by_node = np.full(len(left), -1)
        slot_by_node[tree.open] = np.arange(len(tree.open))
        depth = len(_nodes_by_depth(tree.nodes)) - 1
        counts = np.zeros(
            (len(candidate_features), len(tree.open) * NUM_BINS * 2), np.int64
        )
        for block_id, cells, copies in blocks:
            if rules.bootstrap:
                copies = bootstrap_counts(
                    copies, quantiles, _make_rng(rules, 1, tree.number, block_id)
                )
            rows = np.flatnonzero(copies > 0)
            row_offsets = rows * row_width
            node_ids = np.zeros_like(rows)
            for _ in range(depth):
                node_ids = left.take(node_ids) + (
                    cells.take(row_offsets + feature.take(node_ids))
                    > threshold.take(node_ids)
                )
            slots = slot_by_node.take(node_ids)
            active = np.flatnonzero(slots >= 0)
            slots = slots.take(active)
            row_offsets = row_offsets.take(active)
            sample_counts = copies.take(rows.take(active))
            slot_offsets = slots * (NUM_BINS * 2)
            for histogram, features in zip(counts, candidate_features):
                np.add.at(
                    histogram,
                    slot_offsets + cells.take(row_offsets + features.take(slots)),
                    sample_counts,
                )
        nonzero = np.flatnonzero(counts > 0)
        gaps = np.diff(nonzero, prepend=0)
        yield pa.record_batch(
            {
                "tree": [tree.number],
                "gaps": [_encode_counts(gaps)],
                "counts": [_encode_counts(counts.take(nonzero))],
            }
        )


def _encode_counts(numbers: np.ndarray) -> bytes:
    """Serialize integers grouped by byte position, which produces long runs of zeros for shuffle compression."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_counts(encoded: pa.Scalar) -> np.ndarray:
    return (
        np.frombuffer(encoded.as_py(), np.uint8).reshape(8, -1).T.ravel().view(np.int64)
    )


def _select_best_splits(
    forest: Broadcast, rules: _TreeParams, batches: Batches
) -> Batches:
    """Merge each tree's partial histograms and select the best split for each open node.

    A split includes the class counts of both children. Its bin is :data:`NUM_BINS` if no split has a positive gain.
    """
    rows = (row for batch in batches for row in zip(*batch.columns))
    for tree_id, partial_histograms in groupby(rows, key=lambda row: row[0].as_py()):
        tree = _Tree(*forest.value[tree_id])
        candidate_features = tree.tried(rules)
        slots = np.arange(len(tree.open))
        counts = np.zeros(candidate_features.size * NUM_BINS * 2, np.int64)
        for _, gaps, partial_counts in partial_histograms:
            counts[_decode_counts(gaps).cumsum()] += _decode_counts(partial_counts)
        left = (
            counts.reshape(-1, len(slots), NUM_BINS, 2)
            .cumsum(axis=2)
            .swapaxes(0, 1)
            .reshape(len(slots), -1, 2)
        )
        right = left[:, -1:] - left
        gains = _gini_gain(left * rules.class_weights, right * rules.class_weights)
        gains[
            np.minimum(_total_weight(left), _total_weight(right)) < rules.min_leaf_rows
        ] = 0
        best = gains.argmax(axis=1)
        yield pa.record_batch(
            {
                "tree": np.full(len(slots), tree_id),
                "node": tree.open.astype(np.int64),
                "feature": candidate_features[slots, best // NUM_BINS],
                "bin": np.where(gains[slots, best] > 0, best % NUM_BINS, NUM_BINS),
                "counts": matrix_to_list_array(
                    np.hstack([left[slots, best], right[slots, best]])
                ),
            }
        )


def _total_weight(class_totals: np.ndarray) -> np.ndarray:
    return class_totals[..., 0] + class_totals[..., 1]


def _safe_divide(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.divide(part, total, out=np.zeros(part.shape), where=total > 0)


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Gini impurity decrease times the node's weight, given the weighted class counts of both children."""
    left_weight = _total_weight(left)
    right_weight = _total_weight(right)
    fraud_rate_diff = _safe_divide(left[..., 1], left_weight) - _safe_divide(
        right[..., 1], right_weight
    )
    return (
        2
        * _safe_divide(left_weight * right_weight, left_weight + right_weight)
        * fraud_rate_diff**2
    )


def _nodes_by_depth(nodes: np.ndarray) -> list[np.ndarray]:
    """Return the ids of the nodes reachable from the root, grouped by depth."""
    levels = [np.array([0])]
    while len(left := nodes["left"][levels[-1]][nodes["bin"][levels[-1]] < NUM_BINS]):
        levels.append(np.column_stack([left, left + 1]).ravel())
    return levels


def _build_node_rows(
    forest: Broadcast, rules: _TreeParams, batches: Batches
) -> Batches:
    """Yield the node table rows for each tree id, after merging sibling leaves with the same prediction bottom-up."""
    for tree_id in (
        tree_id for batch in batches for tree_id in batch["id"].to_pylist()
    ):
        nodes = _Tree(*forest.value[tree_id]).nodes.copy()
        weights = nodes["counts"] * rules.class_weights
        predictions = weights.argmax(axis=1)
        for level in reversed(_nodes_by_depth(nodes)):
            is_leaf = nodes["bin"] == NUM_BINS
            parents = level[~is_leaf[level]]
            left = nodes["left"][parents]
            nodes["bin"][
                parents[
                    is_leaf[left]
                    & is_leaf[left + 1]
                    & (predictions[left] == predictions[left + 1])
                ]
            ] = NUM_BINS
        reachable = np.concatenate(_nodes_by_depth(nodes))
        is_split = nodes["bin"][reachable] < NUM_BINS
        feature = nodes["feature"][reachable] * is_split
        left = np.where(is_split, nodes["left"][reachable], reachable)
        yield pa.record_batch(
            {
                "tree": np.full(len(reachable), tree_id, np.int32),
                "node": np.arange(len(reachable), dtype=np.int32),
                "feature": feature.astype(np.int32),
                "threshold": np.where(
                    is_split, rules.edges[feature, nodes["bin"][reachable]], 0
                ),
                "left": reachable.searchsorted(left).astype(np.int32),
                "right": reachable.searchsorted(left + is_split).astype(np.int32),
                "fraud_share": _safe_divide(
                    weights[reachable, 1], _total_weight(weights[reachable])
                ),
                "gain": _gini_gain(weights[left], weights[left + is_split]),
            }
        )
