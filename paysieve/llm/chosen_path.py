"""Candidate generation for a set-similarity join, using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Sets are partitioned into buckets by a few sampled tokens, so two sets share one bucket for each sampled token they
have in common. Large buckets are split recursively on further tokens, and small ones are searched by brute force
over short sketches. The fan-out of a split is chosen so that a pair at the threshold shares :data:`GROWTH_FACTOR`
buckets on average. Its buckets then form a branching process whose extinction probability has a known bound at any
depth, which gives the number of runs needed to reach the target recall. All runs execute in parallel.

Spark splits the buckets that are too large for one task, and each task continues splitting locally. A dense bucket,
whose members are mostly similar, gains nothing from splitting, so it is searched as is, in block pairs if it is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import slice_by_size, value_sizes, segment_starts
from paysieve.operators.frames import union_all
from paysieve.operators.lookup import salted_join
from paysieve.session import Workspace

# Number of sampled tokens in a sketch, stored as one byte each.
SKETCH_SIZE = 256
GROWTH_FACTOR = 1.2
# Number of members sampled to estimate the similarity within a bucket.
BUCKET_SAMPLE_SIZE = 32
MEMBERS_PER_BATCH = 4096
COMPARISONS_PER_BATCH = 1 << 13

CANDIDATES_SCHEMA = "set_id long, partners array<long>, anchor long, crowd long"


@dataclass(frozen=True)
class SearchConfig:
    """Accuracy targets and bucket size limits for the candidate search.

    :param threshold: Minimum Jaccard similarity for two sets to be linked.
    :param recall: Minimum probability of finding a pair at the threshold; recall is higher for more similar pairs.
    :param small_bucket: Buckets with up to this many sets are searched by brute force.
    :param task_bucket: Maximum number of sets from one bucket that a task receives.
    :param seed: Random seed for token sampling.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    small_bucket: int = 64
    task_bucket: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall < 1
            and 2 <= self.small_bucket <= self.task_bucket
        ):
            raise ValueError(
                "The threshold must be 0.1 to 1, the recall below 1, and buckets must hold two sets."
            )

    @property
    def fan_out(self) -> float:
        """Mean number of tokens sampled per split."""
        return GROWTH_FACTOR / self.threshold

    @property
    def runs(self) -> int:
        """Number of runs needed to miss a pair at the threshold with probability at most ``(1 - recall) / 2``."""
        whole, fraction = divmod(self.fan_out, 1)
        miss_prob = 0.0
        for _ in range(1000):
            token_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = token_miss_prob**whole * (
                1 - fraction + fraction * token_miss_prob
            )
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def first_tokens(self) -> int:
        """Total number of tokens sampled by the first split across all runs."""
        return math.ceil(self.runs * self.fan_out)

    @property
    def least_agreement(self) -> int:
        """Minimum matching sketch bytes; rejects a pair at the threshold with probability at most ``(1 - recall) / 2``."""
        n, p = SKETCH_SIZE, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= (1 - self.recall) / 2 for tail in accumulate(binomial_pmf))


class CandidatePairs(NamedTuple):
    """Candidate pairs, and the size of the largest bucket searched.

    Each row of ``lists`` has a ``set_id`` and its ``partners`` with smaller ids in one bucket, so a pair may appear
    more than once. Similar sets usually get the same ``anchor``, and ``crowd`` estimates their total weight.
    """

    lists: DataFrame
    largest_bucket: int


def find_candidates(
    sets: DataFrame, search: SearchConfig, workspace: Workspace
) -> CandidatePairs:
    """Find candidate pairs in ``set_id, weight, sketch, paths``, where ``paths`` holds a set's first-split tokens."""
    members = sets.select("set_id", F.explode("paths").alias("path"))
    searchable_dfs = []
    largest_bucket = search.task_bucket
    while True:
        bucket_sizes = workspace.stage(
            members.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        colliding = salted_join(members, bucket_sizes, "path")
        bucketed = workspace.stage(
            colliding.join(sets.select("set_id", "weight", "sketch"), "set_id")
        )
        fits_in_task = F.col("size") <= search.task_bucket
        searchable_dfs.append(bucketed.filter(fits_in_task))
        if bucket_sizes.filter(~fits_in_task).isEmpty():
            break
        classified = workspace.stage(
            _classify_buckets(bucketed.filter(~fits_in_task), search)
        )
        oversized = workspace.stage(
            salted_join(bucketed.filter(~fits_in_task), classified.drop("size"), "path")
        )
        largest_bucket = max(
            largest_bucket,
            classified.filter("alike").agg(F.max("size")).first()[0] or 0,
        )
        searchable_dfs.append(
            _split_into_block_pairs(oversized.filter("alike").drop("alike"), search)
        )
        members = _split(oversized.filter("NOT alike"), search)

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = BucketSearcher(search)
        for batch in batches:
            for row_slice in slice_by_size(
                value_sizes(batch["sets"]), MEMBERS_PER_BATCH
            ):
                yield searcher.candidates(batch[row_slice])

    sorted_sets = F.sort_array(
        F.collect_list(F.struct("set_id", "weight", "sketch"))
    ).alias("sets")
    buckets = (
        union_all(searchable_dfs)
        .repartition("path")
        .groupBy("path", "size")
        .agg(sorted_sets)
    )
    return CandidatePairs(
        buckets.mapInArrow(search_buckets, CANDIDATES_SCHEMA), largest_bucket
    )


def is_dense_bucket(sketches: np.ndarray, fan_out: float) -> bool:
    """Return whether splitting these sets would increase the expected number of pairs to compare."""
    count = len(sketches)
    return (
        _count_sketch_matches(sketches, sketches).sum() / SKETCH_SIZE - count
    ) * fan_out > count * (count - 1)


class BucketSearcher:
    """Finds candidate pairs in buckets that fit in a single task."""

    def __init__(self, search: SearchConfig) -> None:
        self._search = search
        self._least_agreement = search.least_agreement

    def candidates(self, buckets: pa.RecordBatch) -> pa.RecordBatch:
        """Return the :class:`CandidatePairs` rows for a batch of ``path, size, sets`` buckets."""
        sets = buckets["sets"].flatten()
        counts = value_sizes(buckets["sets"])
        ids = sets.field("set_id").to_numpy()
        weights = sets.field("weight").to_numpy()
        sketches = _sketch_matrix(sets.field("sketch"))
        partners = []
        degrees = np.zeros(len(ids), np.int64)
        anchors = np.arange(len(ids))
        for path, start, count in zip(
            buckets["path"].to_pylist(),
            segment_starts(counts).tolist(),
            counts.tolist(),
        ):
            rows = slice(start, start + count)
            is_candidate = self.close_pairs(sketches[rows], path)
            partners.append(
                np.broadcast_to(ids[rows], is_candidate.shape)[is_candidate]
            )
            degrees[rows] = is_candidate.sum(axis=1)
            anchors[rows] = np.where(
                degrees[rows], start + is_candidate.argmax(axis=1), anchors[rows]
            )
        while (anchors[anchors] != anchors).any():
            anchors = anchors[anchors]
        # A block pair holds only part of its bucket, so scale the weights up to the full bucket size.
        group_weights = np.bincount(anchors, weights)[anchors] * np.repeat(
            buckets["size"].to_numpy() / counts, counts
        )
        has_partners = degrees > 0
        return pa.record_batch(
            {
                "set_id": ids[has_partners],
                "partners": to_list_array(
                    degrees[has_partners], np.concatenate(partners)
                ),
                "anchor": ids[anchors[has_partners]],
                "crowd": group_weights[has_partners].astype(np.int64),
            }
        )

    def close_pairs(self, sketches: np.ndarray, path: int) -> np.ndarray:
        """Return a strictly lower-triangular mask of pairs that share a leaf and have enough matching sketch bytes."""
        if len(sketches) <= self._search.small_bucket:
            return np.tril(
                _count_sketch_matches(sketches, sketches) >= self._least_agreement, -1
            )
        is_candidate = np.zeros((len(sketches),) * 2, bool)
        for leaf in self._leaves(sketches, np.random.default_rng(path % 2**64)):
            leaf_sketches = sketches[leaf]
            step = max(1, COMPARISONS_PER_BATCH // len(leaf))
            for stop in range(step, len(leaf) + step, step):
                is_match = (
                    _count_sketch_matches(
                        leaf_sketches[stop - step : stop], leaf_sketches[:stop]
                    )
                    >= self._least_agreement
                )
                is_candidate[leaf[stop - step : stop, None], leaf[:stop]] = is_match
        return np.tril(is_candidate, -1)

    def _leaves(
        self, sketches: np.ndarray, rng: np.random.Generator
    ) -> Iterator[np.ndarray]:
        fan_out = self._search.fan_out
        pending = [np.arange(len(sketches))]
        while pending:
            bucket = pending.pop()
            is_small = len(bucket) <= self._search.small_bucket
            if is_small or is_dense_bucket(
                sketches[rng.permutation(bucket)[:BUCKET_SAMPLE_SIZE]], fan_out
            ):
                yield bucket
                continue
            for token in rng.integers(SKETCH_SIZE, size=int(fan_out + rng.random())):
                ordered = bucket[np.argsort(sketches[bucket, token], kind="stable")]
                sizes = np.bincount(sketches[bucket, token])
                ends = np.cumsum(sizes)
                pending += [
                    ordered[end - size : end]
                    for end, size in zip(ends[sizes > 1], sizes[sizes > 1])
                ]


def _count_sketch_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, None] == right).view(np.uint8).sum(axis=2, dtype=np.uint16)


def _sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, SKETCH_SIZE
    )


def _classify_buckets(oversized: DataFrame, search: SearchConfig) -> DataFrame:
    """Return ``path, size, alike`` per bucket, estimating density from at most :data:`BUCKET_SAMPLE_SIZE` members."""

    def classify(sample: pa.Table) -> pa.Table:
        is_dense = bool(
            is_dense_bucket(_sketch_matrix(sample["sketch"]), search.fan_out)
        )
        return (
            sample.select(["path", "size"])
            .slice(0, 1)
            .append_column("alike", pa.array([is_dense]))
        )

    member_hash = F.xxhash64("path", "set_id")
    samples = oversized.groupBy(
        "path", "size", F.pmod(member_hash, F.lit(BUCKET_SAMPLE_SIZE))
    ).agg(F.min_by("sketch", member_hash).alias("sketch"))
    by_bucket = samples.select("path", "size", "sketch").groupBy("path")
    return by_bucket.applyInArrow(classify, "path long, size long, alike boolean")


def _split(oversized: DataFrame, search: SearchConfig) -> DataFrame:
    """Split each bucket once and return ``set_id, path``. A bucket's path determines which tokens are sampled."""
    num_tokens = F.floor(
        search.fan_out + F.pmod(F.xxhash64("path"), F.lit(2**20)) / 2**20
    )
    branches = oversized.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), num_tokens))
    )
    token = F.substring(
        "sketch", F.pmod(F.hash("path", "branch"), F.lit(SKETCH_SIZE)) + 1, 1
    )
    return branches.select("set_id", F.xxhash64("path", "branch", token).alias("path"))


def _split_into_block_pairs(oversized: DataFrame, search: SearchConfig) -> DataFrame:
    """Hash each bucket into blocks and emit one bucket per block pair, so every pair of sets is still covered."""
    num_blocks = F.ceil(2 * F.col("size") / search.task_bucket)
    block_id = F.pmod(F.xxhash64("path", "set_id"), num_blocks)
    paired = oversized.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).filter(F.col("other") != block_id)
    return paired.withColumn(
        "path",
        F.xxhash64("path", F.least(block_id, "other"), F.greatest(block_id, "other")),
    ).drop("other")
