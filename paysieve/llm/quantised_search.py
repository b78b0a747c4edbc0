"""Exact cosine nearest-neighbour search, implemented as a block matrix join over int8-quantised vectors.

Each tile estimates all cosine similarities between two blocks from int8 dot products, and the norms of the two
quantisation residuals bound the error. A pair is pruned if its upper bound is below the query's k-th best lower
bound. Only the remaining pairs are rescored with the original vectors, and a heap selects the top k, first within
each tile and then across tiles. The bounds are guaranteed to hold, so quantisation does not reduce recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.vector_tiles import (
    BLOCK_ROWS,
    VectorBlock,
    search_tiles,
    filter_valid_vectors,
)

QUANTISATION_LEVELS = 127
# Integer sums below this are exact in float32, so its fast matrix multiplication can replace an int8 one.
MAX_EXACT_FLOAT32_INT = 2**24
# Allows for float64 rounding error in the arithmetic around the integer dot products.
ROUNDING_TOLERANCE = 1e-9
ROWS_PER_BATCH = 10_000

Hit = tuple[int, int, float]


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 codes, with each vector's quantisation step size and residual norm."""

    codes: np.ndarray
    steps: np.ndarray
    residuals: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise and quantise non-zero vectors."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        steps = np.abs(unit_vectors).max(axis=1, keepdims=True) / QUANTISATION_LEVELS
        codes = np.rint(unit_vectors / steps).astype(np.int8)
        return cls(
            codes, steps[:, 0], np.linalg.norm(unit_vectors - codes * steps, axis=1)
        )

    def cosine_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bound matrices for the pairwise cosine similarities with ``other``."""
        dtype = (
            np.float32
            if self.codes.shape[1] * QUANTISATION_LEVELS**2 < MAX_EXACT_FLOAT32_INT
            else np.float64
        )
        estimates = (
            (self.codes.astype(dtype) @ other.codes.astype(dtype).T)
            * self.steps[:, None]
            * other.steps
        )
        errors = np.outer(1 + self.residuals, 1 + other.residuals) - (
            1 - ROUNDING_TOLERANCE
        )
        return estimates - errors, estimates + errors


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates by float64 cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller id, and a
    candidate with the same id as the query is excluded. Rows with a null id are skipped, as are vectors that are
    null, empty, zero or contain a null or non-finite component. Duplicate ids are deduplicated to their smallest
    vector, and only vectors of the same dimension are compared. A query with fewer than ``k`` candidates returns
    one row per candidate, or no rows if it has none.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def search_tile(
        query_block: VectorBlock, candidate_block: VectorBlock
    ) -> Iterator[Hit]:
        vectors = _rescale_vectors(candidate_block.vectors)
        quantised = QuantisedVectors.of(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        for strip in query_block.strips():
            query_vectors = _rescale_vectors(strip.vectors)
            masks = prune_candidates(
                QuantisedVectors.of(query_vectors),
                quantised,
                strip.ids[:, None] != candidate_block.ids,
                k,
            )
            for query_id, query, query_norm, mask in zip(
                strip.ids.tolist(),
                query_vectors,
                np.linalg.norm(query_vectors, axis=1),
                masks,
            ):
                rows = np.flatnonzero(mask)
                cosines = (vectors[rows] * query).sum(axis=1) / (
                    norms[rows] * query_norm
                )
                yield from _best(
                    (
                        (query_id, *hit)
                        for hit in zip(
                            candidate_block.ids[rows].tolist(), cosines.tolist()
                        )
                    ),
                    k,
                )

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = (hit for batch in batches for hit in zip(*batch.to_pydict().values()))
        ranked = (
            (query_id, rank, vec_id, score)
            for _, query_hits in groupby(hits, itemgetter(0))
            for rank, (query_id, vec_id, score) in enumerate(_best(query_hits, k), 1)
        )
        row_type = pa.struct(
            {
                "query_id": pa.int64(),
                "rank": pa.int32(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
        )
        while rows := list(islice(ranked, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    is_non_zero = F.exists("embedding", lambda component: component != 0)
    valid_queries, valid_candidates = (
        filter_valid_vectors(df).filter(is_non_zero) for df in (queries, candidates)
    )
    hits_by_query = search_tiles(
        valid_queries, valid_candidates, search_tile, "double", block_rows
    ).repartition("query_id")
    return hits_by_query.sortWithinPartitions("query_id").mapInArrow(
        merge_top_k, "query_id long, rank int, vec_id long, score double"
    )


def prune_candidates(
    queries: QuantisedVectors, candidates: QuantisedVectors, allowed: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the ``allowed`` pairs that could be in each query's top ``k``, given the error bounds."""
    lower, upper = queries.cosine_bounds(candidates)
    lower[~allowed] = -np.inf
    kth_index = max(0, lower.shape[1] - k)
    return allowed & (
        upper >= np.partition(lower, kth_index, axis=1)[:, kth_index, None]
    )


def _best(hits: Iterable[Hit], k: int) -> list[Hit]:
    return heapq.nlargest(k, hits, key=lambda hit: (hit[2], -hit[1]))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
