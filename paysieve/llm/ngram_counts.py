"""Compute the corpus count of the n-gram ending at every token, without exploding to one row per token.

Documents are tokenised once into *blocks* of about a million tokens. For each n-gram order, every block sends the
64-bit keys of its distinct n-grams and their local counts to *shards* partitioned by key. Each shard sums the
counts and returns the totals to each block in request order. Keys are hashes and are deduplicated per block, so
frequent n-grams do not cause skew. The number of shards scales with the corpus, and no n-gram is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import (
    hash_words,
    slice_by_size,
    splitmix64,
    value_sizes,
    split_words,
    segment_starts,
)
from paysieve.operators.frames import union_all
from paysieve.session import Workspace, releasing_shuffles

BYTES_PER_BLOCK = 6 << 20
TOKENS_PER_SHARD = 1_000_000
# Sentinel keys for the end-of-text token and the start-of-text context; the two values are arbitrary.
END, BEGIN = np.uint64(1), np.uint64(2)


class DocumentRole(IntEnum):
    """The data split of a document. All splits are scored; ``KEPT`` and ``DELETED`` form the training set."""

    KEPT = 0
    DELETED = 1
    UNSEEN = 2


class CorpusTotals(NamedTuple):
    """Document, token and vocabulary totals for the counted documents."""

    documents: int
    tokens: int
    distinct_tokens: int


class CountedBlock(NamedTuple):
    """A block's document ids and token lengths and, for each order, the count of the n-gram ending at each token."""

    doc_ids: pa.Array
    lengths: np.ndarray
    counts: Iterator[np.ndarray]


class NgramCounts:
    """Counts of all n-grams up to ``order``, for the ``KEPT`` split and for the full training set."""

    def __init__(self, docs: DataFrame, order: int, workspace: Workspace) -> None:
        """Count the n-grams in ``doc_id, role, text`` rows. Staged tables share the lifetime of ``workspace``."""
        fields = (
            "role int, tokens long, lengths array<long>, words binary, codes binary"
        )
        blocks = docs.mapInArrow(
            _tokenise, f"doc_ids array<{dict(docs.dtypes)['doc_id']}>, {fields}"
        )
        self._blocks = workspace.stage(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        role_totals = (
            self._blocks.groupBy("role")
            .agg(F.sum(F.array_size("lengths")), F.sum("tokens"))
            .collect()
        )
        total_tokens = sum(tokens for *_, tokens in role_totals)
        num_shards = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_tokens / TOKENS_PER_SHARD),
        )
        with releasing_shuffles(docs.sparkSession):
            # The highest order has the largest shuffle, so run it first, while the least data is staged.
            counts_by_order = [
                workspace.stage(self._answers(length, num_shards))
                for length in range(order, 0, -1)
            ]
        self._answered = union_all(counts_by_order)

        def compute_totals(
            max_role: DocumentRole, vocab_size: int | None
        ) -> CorpusTotals:
            included = [row for row in role_totals if row.role <= max_role]
            return CorpusTotals(
                sum(row[1] for row in included),
                sum(row[2] for row in included),
                vocab_size or 0,
            )

        kept_vocab_size, training_vocab_size = (
            counts_by_order[-1]
            .agg(F.sum("distinct_in_kept"), F.sum("distinct_in_training"))
            .first()
        )
        self.kept = compute_totals(DocumentRole.KEPT, kept_vocab_size)
        self.training = compute_totals(DocumentRole.DELETED, training_vocab_size)

    def map_deleted(
        self, func: Callable[[CountedBlock], pa.Table], schema: str, order: int
    ) -> DataFrame:
        """Apply ``func`` to each ``DELETED`` block, using counts from the ``KEPT`` split up to ``order``."""
        is_deleted = F.col("role") == DocumentRole.DELETED.value
        shard_counts = self._answered.filter(is_deleted & (F.col("length") <= order))
        return _map_blocks(
            self._blocks.filter(is_deleted), shard_counts, "in_kept", func, schema
        )

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using counts from the full training set."""
        return _map_blocks(self._blocks, self._answered, "in_training", func, schema)

    def _answers(self, length: int, num_shards: int) -> DataFrame:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                *_, keys = _ngram_keys(block, length)
                keys, counts = np.unique(keys, return_counts=True)
                shard_ids, sizes = np.unique(
                    ((keys >> 32) * np.uint64(num_shards)) >> 32, return_counts=True
                )
                role = block["role"][0].as_py()
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"][0], len(shard_ids)),
                        "role": pa.repeat(block["role"][0], len(shard_ids)),
                        "shard": shard_ids.astype(np.int64),
                        "keys": to_list_array(sizes, keys.view(np.int64)),
                        "counts": to_list_array(
                            sizes,
                            (counts * (role != DocumentRole.UNSEEN)).astype(np.int32),
                        ),
                    }
                )

        requests = self._blocks.drop("doc_ids").mapInArrow(
            build_requests,
            "block long, role int, shard long, keys array<long>, counts array<int>",
        )
        shard_counts = requests.groupBy("shard").applyInArrow(
            _lookup_shard_counts,
            "block long, role int, shard long, in_kept array<long>, in_training array<long>,"
            " distinct_in_kept long, distinct_in_training long",
        )
        return shard_counts.withColumn("length", F.lit(length))


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for role in DocumentRole:
            docs = batch.filter(pc.equal(batch["role"], role.value))
            for block_slice in slice_by_size(
                value_sizes(docs["text"]), BYTES_PER_BLOCK
            ):
                vocabulary, codes, lengths = split_words(docs["text"][block_slice])
                codes = np.insert(codes, np.cumsum(lengths), len(vocabulary))
                # Sort the vocabulary by descending frequency so that most codes are small and compress well.
                frequency_order = np.argsort(-np.bincount(codes))
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_array(
                            [len(lengths)], docs["doc_id"][block_slice]
                        ),
                        "role": pa.array([role.value], pa.int32()),
                        "tokens": [len(codes)],
                        "lengths": to_list_array([len(lengths)], lengths + 1),
                        "words": [
                            np.append(hash_words(vocabulary), END)[
                                frequency_order
                            ].tobytes()
                        ],
                        "codes": [_compress_codes(np.argsort(frequency_order)[codes])],
                    }
                )


def _compress_codes(codes: np.ndarray) -> bytes:
    """Compress 32-bit integers with zstd after a byte shuffle (all first bytes, then all second bytes, and so on)."""
    return pa.compress(
        codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_codes(compressed: bytes, count: int) -> np.ndarray:
    return (
        np.frombuffer(pa.decompress(compressed, 4 * count, "zstd"), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )


def _ngram_keys(block: pa.RecordBatch | pa.Table, order: int) -> Iterator[np.ndarray]:
    """Yield, for each n from 1 to ``order``, the hash key of the n-gram ending at each token of a block."""
    word_hashes = np.frombuffer(block["words"][0].as_py(), np.uint64)
    keys = tokens = word_hashes[
        _decompress_codes(block["codes"][0].as_py(), block["tokens"][0].as_py())
    ]
    yield keys
    for _ in range(order - 1):
        keys = np.roll(keys, 1)
        keys[segment_starts(block["lengths"][0].values.to_numpy())] = BEGIN
        keys = splitmix64(keys) + tokens
        yield keys


def _lookup_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts and return the totals for each block. The first row holds the distinct n-gram counts."""
    sizes = value_sizes(questions["keys"])
    roles = questions["role"].to_numpy()
    _, ngram_ids = np.unique(
        pc.list_flatten(questions["keys"]).to_numpy(), return_inverse=True
    )
    counts = pc.list_flatten(questions["counts"]).to_numpy()
    is_first = np.arange(len(questions)) == 0
    training_counts = np.bincount(ngram_ids, counts).astype(np.int64)
    kept_counts = np.bincount(
        ngram_ids, counts * np.repeat(roles == DocumentRole.KEPT, sizes)
    ).astype(np.int64)
    is_deleted = roles == DocumentRole.DELETED
    return pa.table(
        {
            **{name: questions[name] for name in ("block", "role", "shard")},
            "in_kept": to_list_array(
                sizes * is_deleted, kept_counts[ngram_ids[np.repeat(is_deleted, sizes)]]
            ),
            "in_training": to_list_array(sizes, training_counts[ngram_ids]),
            "distinct_in_kept": is_first * np.count_nonzero(kept_counts),
            "distinct_in_training": is_first * np.count_nonzero(training_counts),
        }
    )


def _map_blocks(
    blocks: DataFrame,
    shard_counts: DataFrame,
    count_col: str,
    func: Callable[[CountedBlock], pa.Table],
    schema: str,
) -> DataFrame:
    def apply_with_counts(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        ngram_lengths = block_counts["length"].to_numpy()
        shard_order = np.argsort(block_counts["shard"].to_numpy())

        def iter_counts() -> Iterator[np.ndarray]:
            for length, keys in enumerate(_ngram_keys(block, ngram_lengths.max()), 1):
                key_counts = pc.list_flatten(
                    block_counts[count_col].take(
                        shard_order[ngram_lengths[shard_order] == length]
                    )
                ).to_numpy()
                yield key_counts[np.unique(keys, return_inverse=True)[1]]

        return func(
            CountedBlock(
                block["doc_ids"][0].values,
                block["lengths"][0].values.to_numpy(),
                iter_counts(),
            )
        )

    counts_by_block = shard_counts.select(
        "block", "length", "shard", count_col
    ).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(apply_with_counts, schema)
    )
