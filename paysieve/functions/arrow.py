"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def collect_groups_by_row(
    group_rows: list[tuple[int, np.ndarray]], num_rows: int
) -> pa.ListArray:
    """Invert ``(group ID, row indices)`` pairs into a list of group IDs for each of ``num_rows`` rows."""
    row_indices = np.concatenate(
        [np.empty(0, dtype=np.int64), *(indices for _, indices in group_rows)]
    )
    group_ids = np.repeat(
        np.array([group_id for group_id, _ in group_rows], dtype=np.int32),
        [len(indices) for _, indices in group_rows],
    )
    return to_list_array(
        np.bincount(row_indices, minlength=num_rows),
        group_ids[np.argsort(row_indices, kind="stable")],
    )
