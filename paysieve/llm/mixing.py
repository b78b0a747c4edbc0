"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a stream of its documents in seeded random order, repeated until it reaches its target and split
into blocks with equal word counts. This gives an exact block quota per source. A binary tree over the output
shards splits the quotas: at each node, one multivariate hypergeometric sample decides how many blocks of each
source go to the left child, which is equivalent to a global shuffle of the blocks. Each leaf therefore gets a
disjoint range of draw indices per source, a permutation maps those indices to blocks, and each shard shuffles its
documents locally. A node's sample depends only on the seed and the node, so shards traverse the tree
independently and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.batches import segment_indices, splitmix64
from paysieve.llm.corpus import WORD_PATTERN, unique_column_name, valid_utf8_text
from paysieve.operators.ordering import running_sum, with_running_aggregates
from paysieve.session import Workspace, stage_table

# Weights are set per source, so cardinality should be low; this caps the data that is collected and broadcast.
MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than a billion items, and each source may add a final partial block.
MAX_BLOCKS = 10**9 - MAX_SOURCES - 1
FEISTEL_ROUNDS = 6
# Documents are sorted by a seeded hash of id and text; the row id only breaks ties between duplicate rows.
SORT_COLUMNS = ("lot", "row")

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Size and layout settings for a mixture.

    :param share: Output word count as a fraction of the input word count.
    :param max_repeats: Maximum times a document is sampled, which caps a source's target at this multiple of its size.
    :param block_words: Words per single-source block assigned to a shard; increased to stay under a billion blocks.
    :param shard_words: Average number of words per shard.
    :param seed: Random seed for document selection and order.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 4096
    shard_words: int = 1_000_000
    seed: int = 0


class Mixture(NamedTuple):
    """The sampled documents and their sampling statistics.

    ``documents`` has one row per sampled occurrence of a document, shuffled within each shard: the input columns,
    ``shard`` and ``epoch`` (0 for the first occurrence). ``ledger`` has one row per input row:
    ``doc_id, source, size, source_size, target`` and ``taken``, the number of words sampled including repeats.
    """

    documents: DataFrame
    ledger: DataFrame


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> Mixture:
    """Sample whole documents so that each ``source`` contributes words in proportion to its weight.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sorted sources (null
    last). Missing sources have weight 0. Each source's word count is within half a short document of its target,
    and the sample counts of its documents differ by at most one. The result depends on the seed and the rows, but
    not on row order or partitioning.

    Null is treated as a regular source. Null and blank texts have no words and are never sampled. Duplicate rows
    and rows with a null id are separate documents, and long texts are never truncated. Empty input gives an empty
    mixture. Other columns are preserved in ``documents``, but existing ``shard`` and ``epoch`` columns are replaced.
    """
    spark = docs.sparkSession
    staged_docs = stage_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot"),
            F.regexp_count(valid_utf8_text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.col("source").cast("string").alias("source"),
            "doc_id",
            F.struct("*").alias("document"),
        ),
        "mixing",
    )
    sizes = _source_sizes(staged_docs)
    targets = compute_capped_targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, config
    )
    source_plan = pa.table(
        {
            "name": pa.array(sizes.keys(), pa.string()),
            "stream": pa.array(range(len(sizes)), pa.int64()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array([targets[source] for source in sizes], pa.float64()),
        }
    )
    doc_sizes = staged_docs.drop("document").join(
        F.broadcast(spark.createDataFrame(source_plan)), F.expr("source <=> name")
    )

    total_words = sum(targets.values())
    block_words = max(config.block_words, math.ceil(total_words / MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(targets[source] / block_words) for source in sizes], np.int64
    )
    blocks = assign_blocks_to_shards(
        spark, quotas, max(1, math.ceil(total_words / config.shard_words)), config.seed
    )
    with Workspace(spark, "streams") as workspace:
        assignments = _build_source_streams(doc_sizes, block_words, workspace).join(
            blocks, ["stream", "block"]
        )
        samples = stage_table(assignments.drop("stream", "block"), "picks")

    sampled_words = (F.col("size") * F.zeroifnull("count")).alias("taken")
    sample_counts = doc_sizes.join(samples.groupBy("row").count(), "row", "left")
    return Mixture(
        _shuffle_documents(docs, staged_docs, samples),
        sample_counts.select(
            "doc_id", "source", "size", "source_size", "target", sampled_words
        ),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], config: MixConfig
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the others by weight."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    budget = Fraction(config.share) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        exact_weights, key=lambda source: sizes[source] / exact_weights[source]
    ):
        target = min(
            budget * exact_weights[source] / remaining_weight,
            config.max_repeats * sizes[source],
        )
        targets[source], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - exact_weights[source],
        )
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return one ``shard, stream, block`` row per block in each quota. Shard sizes differ by at most one block."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = shard_draw_ranges(quotas, num_shards, shard, seed)
            streams = np.repeat(np.arange(len(quotas)), counts)
            blocks = feistel_permute(
                segment_indices(starts, counts),
                quotas[streams],
                streams + seed * MAX_SOURCES,
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(blocks), shard),
                    "stream": streams,
                    "block": blocks,
                }
            )

    num_partitions = min(num_shards, spark.sparkContext.defaultParallelism)
    return spark.range(num_shards, numPartitions=num_partitions).mapInArrow(
        sample_blocks, "shard long, stream long, block long"
    )


def shard_draw_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree from the root to a shard's leaf and return its first draw index and draw count per source."""
    total = int(quotas.sum())
    low = 0
    high = num_shards
    starts, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudo-random permutation of ``0 .. size - 1``.

    A Feistel network permutes a domain sized to the next power of four, and is reapplied until the result is in
    range (cycle walking).
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = splitmix64(keys.astype(np.uint64) + 1)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(keys[pending] + right * FEISTEL_ROUNDS + round_index) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _source_sizes(df: DataFrame) -> dict[Source, int]:
    sizes = (
        df.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing."
        )
    return dict(sizes)


def _build_source_streams(
    doc_sizes: DataFrame, block_words: int, workspace: Workspace
) -> DataFrame:
    """Return one ``row, lot, epoch, stream, block`` row per sampled occurrence of a document.

    The final, partial epoch takes documents in order while they fit entirely. The next one may be very long, so the
    remaining gap is filled with the leftover documents, shortest first, while their midpoint is within the target.
    """
    non_empty = doc_sizes.filter("size > 0").select(
        "row", "lot", "size", "stream", "source_size", "target"
    )
    with_offsets = workspace.stage(
        _with_cumulative_words(non_empty, "stop", SORT_COLUMNS)
    )
    with_offsets = with_offsets.selectExpr(
        "*",
        "int(target / source_size) AS last",
        "last * source_size + stop <= target AS fits",
    )
    epochs = with_offsets.withColumn(
        "epoch", F.expr("explode(sequence(0, last))")
    ).filter("epoch < last OR fits")
    base_samples = epochs.withColumn(
        "start", F.expr("epoch * source_size + stop - size")
    )

    leftover_docs = with_offsets.filter("NOT fits")
    gaps = leftover_docs.groupBy("stream").agg(
        F.expr("min(last * source_size + stop - size) AS gap_start")
    )
    fill_candidates = leftover_docs.join(F.broadcast(gaps), "stream").filter(
        "gap_start + size / 2 < target"
    )
    fill_offsets = _with_cumulative_words(
        workspace.stage(fill_candidates), "piled", ["size", *SORT_COLUMNS]
    )
    fill_samples = fill_offsets.withColumns(
        {"epoch": F.col("last"), "start": F.expr("gap_start + piled - size")}
    )

    midpoint = F.expr("start + size / 2")
    samples = base_samples.union(fill_samples.select(base_samples.columns)).filter(
        midpoint < F.col("target")
    )
    return samples.select(
        "row", "lot", "epoch", "stream", F.floor(midpoint / block_words).alias("block")
    )


def _with_cumulative_words(
    df: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    return with_running_aggregates(
        df,
        {output_col: running_sum("size")},
        order_by=order_by,
        group_by=["stream"],
        always_slice=True,
    )


def _shuffle_documents(
    docs: DataFrame, staged_docs: DataFrame, samples: DataFrame
) -> DataFrame:
    sharded = samples.join(staged_docs.select("row", "document"), "row").repartition(
        "shard"
    )
    shuffled = sharded.sortWithinPartitions("shard", F.xxhash64("lot", "epoch"))
    temp_col = unique_column_name(docs, "place")
    unpacked = shuffled.select("document.*", F.struct("shard", "epoch").alias(temp_col))
    return unpacked.withColumns(
        {name: F.col(temp_col)[name] for name in ("shard", "epoch")}
    ).drop(temp_col)
