"""NumPy routines for nearest-neighbour search: a k-d tree with bounding boxes and the per-task k-NN search."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from paysieve.functions.arrow import to_list_array

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 512
QUERY_BLOCK_SIZE = 2048
ROUNDING_TOLERANCE = 1e-12


class KDTree:
    """A k-d tree that recursively splits points at the mean of their highest-variance axis.

    Child nodes have higher IDs than their parent. A leaf holds more than ``leaf_size`` of the input points
    only if they are all identical.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self._splits: dict[int, tuple[int, float, int]] = {}
        self.nodes = 1
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size or (node_points == node_points[0]).all():
                continue
            axis = int((node_points - node_points[0]).var(axis=0).argmax())
            values = node_points[:, axis]
            threshold = float(
                np.clip(
                    values.mean(), values.min(), np.nextafter(values.max(), -np.inf)
                )
            )
            self._splits[node] = (axis, threshold, self.nodes)
            stack += [
                (self.nodes, node_points[values <= threshold]),
                (self.nodes + 1, node_points[values > threshold]),
            ]
            self.nodes += 2
        self._low = np.full((self.nodes, points.shape[1]), np.inf)
        self._high = -self._low

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that contains any of ``points``, with the row indices of those points."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node not in self._splits:
                yield node, rows
                continue
            axis, threshold, child = self._splits[node]
            left_mask = points[rows, axis] <= threshold
            stack += [
                branch
                for branch in ((child, rows[left_mask]), (child + 1, rows[~left_mask]))
                if len(branch[1])
            ]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each point."""
        leaf_ids = np.empty(len(points), dtype=np.int32)
        for leaf, rows in self.leaves(points):
            leaf_ids[rows] = leaf
        return leaf_ids

    def enclose(self, leaf_ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding box of the data in each non-empty leaf and propagate the bounds up to the root."""
        self._low[leaf_ids], self._high[leaf_ids] = low, high
        for node in sorted(self._splits, reverse=True):
            child = self._splits[node][2]
            self._low[node] = self._low[child : child + 2].min(axis=0)
            self._high[node] = self._high[child : child + 2].max(axis=0)

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows whose squared distance to its bounding box is below their ``reach``.

        The caller may lower ``reach`` in place between leaves to prune the rest of the traversal.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            queries = points[rows]
            axis_distances = np.maximum(
                np.maximum(self._low[node] - queries, queries - self._high[node]), 0
            )
            rows = rows[_squared_norms(axis_distances) < reach[rows]]
            if len(rows) and node in self._splits:
                child = self._splits[node][2]
                stack += [(child, rows), (child + 1, rows)]
            elif len(rows):
                yield node, rows


class KnnSearch:
    """Finds the ``k`` nearest points to each query within its squared search radius, ``reach`` (exclusive).

    ``squared`` and ``rows`` hold the squared distances and row indices, nearest first. Missing neighbours
    are padded with infinity and -1 respectively.
    """

    def __init__(
        self, queries: np.ndarray, points: np.ndarray, k: int, reach: np.ndarray
    ) -> None:
        self._queries = queries
        self._points = points
        self._k = k
        self.reach = reach.copy()
        self.squared = np.full((len(queries), k), np.inf)
        self.rows = np.full((len(queries), k), -1)

        tree = KDTree(points, LEAF_SIZE)
        # An oversized leaf contains only duplicates of one point, so keeping any k of them is enough.
        rows_by_leaf = {
            leaf: rows[:k] if len(rows) > LEAF_SIZE else rows
            for leaf, rows in tree.leaves(points)
        }
        tree.enclose(
            np.array(list(rows_by_leaf)),
            np.array([points[rows].min(axis=0) for rows in rows_by_leaf.values()]),
            np.array([points[rows].max(axis=0) for rows in rows_by_leaf.values()]),
        )
        for leaf, query_rows in tree.leaves(queries):
            self._compare(query_rows, rows_by_leaf[leaf])
        query_leaves = tree.locate(queries)
        for leaf, query_rows in tree.within(queries, self.reach):
            self._compare(
                query_rows[query_leaves[query_rows] != leaf], rows_by_leaf[leaf]
            )

    def as_columns(self, point_ids: pa.ChunkedArray) -> dict[str, pa.ListArray]:
        """Return each query's neighbours as the list columns ``neighbour_ids`` and ``squared``."""
        is_valid = self.rows >= 0
        return {
            "neighbour_ids": to_list_array(
                is_valid.sum(axis=1),
                point_ids.combine_chunks().take(self.rows[is_valid]),
            ),
            "squared": to_list_array(is_valid.sum(axis=1), self.squared[is_valid]),
        }

    def _compare(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Prefilter pairs with a matrix product, allowing for rounding error, then compute exact distances."""
        centroid = self._points[candidate_rows].mean(axis=0)
        candidates = self._points[candidate_rows] - centroid
        candidate_norms = _squared_norms(candidates)
        for start in range(0, len(query_rows), QUERY_BLOCK_SIZE):
            block = query_rows[start : start + QUERY_BLOCK_SIZE]
            queries = self._queries[block] - centroid
            query_norms = _squared_norms(queries)
            scores = candidate_norms - 2 * queries @ candidates.T
            limit = self.reach[block] - query_norms
            if len(candidate_rows) > self._k and np.isinf(limit).any():
                limit = np.minimum(
                    limit, np.partition(scores, self._k - 1, axis=1)[:, self._k - 1]
                )
            query_idx, point_idx = np.nonzero(
                scores
                <= (limit + ROUNDING_TOLERANCE * (query_norms + candidate_norms.max()))[
                    :, None
                ]
            )
            self._keep_best(block[query_idx], candidate_rows[point_idx])

    def _keep_best(self, query_rows: np.ndarray, point_rows: np.ndarray) -> None:
        sq_distances = _squared_norms(
            self._queries[query_rows] - self._points[point_rows]
        )
        in_radius = sq_distances < self.reach[query_rows]
        updated_rows = np.unique(query_rows[in_radius])
        merged_query_rows = np.concatenate(
            [np.repeat(updated_rows, self._k), query_rows[in_radius]]
        )
        sq_distances = np.concatenate(
            [self.squared[updated_rows].ravel(), sq_distances[in_radius]]
        )
        point_rows = np.concatenate(
            [self.rows[updated_rows].ravel(), point_rows[in_radius]]
        )
        order = np.lexsort((sq_distances, merged_query_rows))
        top_k = order[
            np.searchsorted(merged_query_rows[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self.squared[updated_rows], self.rows[updated_rows] = (
            sq_distances[top_k],
            point_rows[top_k],
        )
        self.reach[updated_rows] = np.minimum(
            self.reach[updated_rows], self.squared[updated_rows, -1]
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
