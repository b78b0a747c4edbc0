"""Shingle sets (word n-grams as 64-bit hashes), their MinHash signatures and their intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import (
    hash_words,
    segment_indices,
    segment_sums,
    slice_by_size,
    splitmix64,
    value_sizes,
    split_words,
    segment_starts,
)

# Small enough for a batch to stay in the CPU cache while all hash functions are applied to it.
SHINGLES_PER_BATCH = 1 << 15


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return each text's distinct word n-gram hashes. Texts under ``shingle_size`` words, even empty, yield one."""
    vocabulary, codes, lengths = split_words(texts)
    padded_lengths = np.maximum(lengths, shingle_size)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[segment_indices(segment_starts(padded_lengths), lengths)] = hash_words(
        vocabulary
    )[codes]
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])

    counts = padded_lengths - shingle_size + 1
    hashes = hashes[segment_indices(segment_starts(padded_lengths), counts)].view(
        np.int64
    )
    starts = segment_starts(counts)
    for start, count in zip(starts.tolist(), counts.tolist()):
        hashes[start : start + count].sort()
    is_distinct = hashes != np.roll(hashes, 1)
    is_distinct[starts] = True
    return to_list_array(segment_sums(is_distinct, counts), hashes[is_distinct])


def minhash_signatures(sets: pa.ListArray, num_hashes: int, seed: int) -> np.ndarray:
    """Return the rehashed MinHash value of each set (rows) under each hash function (columns).

    The probability that two sets match in a column equals their Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=num_hashes, dtype=np.uint64)
        | 1
    )
    min_hashes = np.empty((num_hashes, len(sets)), np.uint64)
    sizes = value_sizes(sets)
    for chunk in slice_by_size(sizes, SHINGLES_PER_BATCH):
        elements = sets[chunk].flatten().to_numpy().view(np.uint64)
        starts = segment_starts(sizes[chunk])
        permuted = np.empty_like(elements)
        for hash_idx, multiplier in enumerate(multipliers):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted),
                starts,
                out=min_hashes[hash_idx, chunk],
            )
    return splitmix64(min_hashes.T + multipliers)


def intersection_sizes(
    sets: pa.ListArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each (left, right) pair of sets. Pairs must be grouped by left index."""
    encoded = sets.flatten().dictionary_encode()
    sizes = value_sizes(sets)
    encoded_sets = to_list_array(sizes, encoded.indices)
    counts = np.empty(len(left_indices), np.int64)
    in_left_set = np.zeros(len(encoded.dictionary), bool)
    boundaries = np.flatnonzero(np.diff(left_indices, prepend=-1, append=-1)).tolist()
    for start, stop in zip(boundaries, boundaries[1:]):
        left_elements = encoded_sets[left_indices[start]].values.to_numpy()
        right_group = right_indices[start:stop]
        in_left_set[left_elements] = True
        hits = in_left_set.take(encoded_sets.take(right_group).flatten().to_numpy())
        counts[start:stop] = np.add.reduceat(
            hits, segment_starts(sizes[right_group]), dtype=np.int64
        )
        in_left_set[left_elements] = False
    return counts
