"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Each candidate block keeps one sorted list per dimension. A query scans each list in descending order if its own
component is non-negative, ascending otherwise, and computes the full score of every row it visits. The values at
the current depth give an upper bound on the score of any unvisited row, so the query terminates once that bound
cannot beat its k-th result. Queries are batched and share visited rows, which turns the random accesses into one
matrix multiplication per step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm.vector_tiles import (
    BLOCK_ROWS,
    VectorBlock,
    search_tiles,
    filter_valid_vectors,
)

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)
# Integer addition and multiplication in float64 are exact below this value.
MAX_EXACT_FLOAT64_INT = 2**53


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates by integer inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``. Ties are broken by the smaller id, and a candidate with the query's own id is excluded.
    Rows without an id are dropped, as are vectors that are null, empty or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the smallest vector, and only vectors of equal length are compared.
    Components and scores saturate at 64 bits. A query with fewer than ``k`` candidates returns fewer rows, or none.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def quantise(block: VectorBlock) -> VectorBlock:
        limit = MAX_SCORE / scale
        return VectorBlock(
            block.ids, np.floor(scale * block.vectors.clip(-limit, limit))
        )

    def search_tile(
        query_block: VectorBlock, candidate_block: VectorBlock
    ) -> Iterator[tuple[int, int, int]]:
        sorted_lists = SortedLists(quantise(candidate_block))
        for query_batch in quantise(query_block).strips():
            rows, scores, _ = sorted_lists.top(query_batch, k)
            query_idx, rank_idx = np.nonzero(scores > NO_SCORE)
            columns = (
                query_batch.ids[query_idx],
                candidate_block.ids[rows[query_idx, rank_idx]],
                scores[query_idx, rank_idx],
            )
            yield from zip(*(column.tolist() for column in columns))

    hits_df = search_tiles(
        filter_valid_vectors(queries),
        filter_valid_vectors(candidates),
        search_tile,
        "long",
        block_rows,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """A block of integer-valued vectors with one sorted row index per dimension."""

    def __init__(self, block: VectorBlock) -> None:
        self._block = block
        self._rows = np.argsort(block.vectors, axis=0)
        self._values = np.take_along_axis(block.vectors, self._rows, axis=0)

    def top(
        self, queries: VectorBlock, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows, their scores (padded with :data:`NO_SCORE`) and the scan depth."""
        num_rows = len(self._rows)
        best_rows = np.zeros((len(queries.ids), k), np.int64)
        best_scores = np.full(best_rows.shape, NO_SCORE)
        depths = np.zeros(len(queries.ids), np.int64)
        active = np.arange(len(queries.ids))
        visited = np.zeros(num_rows, bool)
        depth = 0
        while len(active) and not visited.all():
            vectors, start = queries.vectors[active], depth
            depths[active] = depth = min(num_rows, depth + 1 + depth // 2)
            descending_rows = self._rows[::-1][start:depth, (vectors >= 0).any(axis=0)]
            ascending_rows = self._rows[start:depth, (vectors < 0).any(axis=0)]
            rows = np.union1d(descending_rows, ascending_rows)
            rows = rows[~visited[rows]]
            visited[rows] = True

            scores = _inner_products(vectors, self._block.vectors[rows])
            scores[queries.ids[active, None] == self._block.ids[rows]] = NO_SCORE
            best_rows[active], best_scores[active] = _merged(
                best_rows[active], best_scores[active], rows, scores
            )
            # A row that ties the k-th score can still win the tie-break on id, so a query stays active on equality.
            active = active[self._bounds(vectors, depth) >= best_scores[active, -1]]
        return best_rows, best_scores, depths

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row beyond ``depth`` in every list."""
        split_by_sign = np.hstack([queries.clip(min=0), queries.clip(max=0)])
        boundary_values = np.concatenate(
            [self._values[-depth], self._values[depth - 1]]
        )
        return _inner_products(split_by_sign, boundary_values[None])[:, 0]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if (
        np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
        < MAX_EXACT_FLOAT64_INT
    ):
        return (left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right).T)
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def _merged(
    best_rows: np.ndarray,
    best_scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_rows`` and ``new_scores`` into each query's current top-k rows and scores."""
    num_queries, k = best_rows.shape
    query_idx, column_idx = np.nonzero(new_scores >= best_scores[:, -1:])
    all_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    all_rows = np.concatenate([best_rows.ravel(), new_rows[column_idx]])
    all_scores = np.concatenate(
        [best_scores.ravel(), new_scores[query_idx, column_idx]]
    )
    order = np.lexsort((all_rows, ~all_scores, all_query_idx))
    top_k_idx = order[
        np.searchsorted(all_query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_k_idx], all_scores[top_k_idx]
