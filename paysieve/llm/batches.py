"""Helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, a vocabulary index per occurrence, and a word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size is at most ``max_size``; an oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def map_column_in_batches(
    column: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
    max_size: int,
) -> Column:
    """Apply ``func`` to a string or list column in size-bounded batches, never splitting an individual value."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in func(
            batch[rows]
            for batch in batches
            for rows in slice_by_size(value_sizes(batch), max_size)
        ):
            yield result
            # Python workers are reused, and Arrow's allocator would otherwise retain peak memory between operators.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that the optimizer does not duplicate it into every filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(column)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all segments ``[start, start + length)``."""
    return np.repeat(starts - segment_starts(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the integer sum of each consecutive segment, with 0 for empty segments."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=0)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = value_sizes(words) > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        segment_sums(non_empty, value_sizes(word_lists)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
