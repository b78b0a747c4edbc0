"""The subsequence string kernel of Lodhi et al. (2002), applied to words.

A word's features are its subsequences of three and four characters, including start and end markers. Each
occurrence is weighted by :data:`GAP_DECAY` to the power of the number of skipped characters, so an inserted
character weakens a match but does not break it. Features are normalised so that a word without repeated letters
has a self-similarity of 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import (
    to_code_points,
    segment_indices,
    slice_by_size,
    value_sizes,
    segment_starts,
)

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED_CHARS = 2
GAP_DECAY = 0.7
BYTES_AT_ONCE = 1 << 16
# Odd multiplier (2**64 divided by the golden ratio) used to hash the characters of a subsequence into one key.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Occurrences(NamedTuple):
    """Parallel arrays holding the hash key, word index and weight of each subsequence occurrence."""

    keys: np.ndarray
    words: np.ndarray
    weights: np.ndarray


class LandmarkIndex:
    """An inverted index from subsequences to a fixed list of landmark words."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        empty = Occurrences(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0))
        keys, word_indices, weights = map(
            np.concatenate, zip(empty, *iter_occurrences(words))
        )
        order = np.argsort(keys, kind="stable")
        self._keys, self._postings = np.unique(keys, return_counts=True)
        self._owners = word_indices[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between ``words`` (rows) and the landmarks (columns)."""
        shape = len(words), len(self.words)
        matrix = np.zeros(shape[0] * shape[1])
        posting_starts = segment_starts(self._postings)
        for key_indices, word_indices, weights in iter_occurrences(words, self._keys):
            counts = self._postings[key_indices]
            posting_indices = segment_indices(posting_starts[key_indices], counts)
            flat_indices = (
                np.repeat(word_indices * shape[1], counts)
                + self._owners[posting_indices]
            )
            np.add.at(
                matrix,
                flat_indices,
                np.repeat(weights, counts) * self._weights[posting_indices],
            )
        return matrix.reshape(shape)

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` at a per-word cost independent of the landmark count."""
        posting_key_indices = np.repeat(np.arange(len(self._keys)), self._postings)
        key_weights = np.bincount(
            posting_key_indices, self._weights * coefficients[self._owners]
        )
        values = np.zeros(len(words))
        for key_indices, word_indices, weights in iter_occurrences(words, self._keys):
            np.add.at(values, word_indices, key_weights[key_indices] * weights)
        return values


def iter_occurrences(
    words: pa.Array, allowed_keys: np.ndarray | None = None
) -> Iterator[Occurrences]:
    """Yield the subsequence occurrences of ``words`` in batches of bounded size.

    If ``allowed_keys`` is given, only matching occurrences are yielded, with each key replaced by its index there.
    """
    for chunk in slice_by_size(value_sizes(words), BYTES_AT_ONCE):
        padded_words = pc.binary_join_element_wise(" ", words[chunk], " ", "")
        lengths = pc.utf8_length(padded_words).to_numpy()
        code_points = to_code_points(
            pc.binary_join(to_list_array([len(padded_words)], padded_words), "")[
                0
            ].as_py()
        ).astype(np.uint64)
        char_to_word = np.repeat(np.arange(len(padded_words)), lengths)
        remaining_chars = np.cumsum(lengths)[char_to_word] - np.arange(len(code_points))
        scales = 1 / _norms(lengths)
        for start in range(0, len(code_points), BYTES_AT_ONCE):
            keys, positions, weights = _extract_subsequences(
                code_points[start:], remaining_chars[start : start + BYTES_AT_ONCE]
            )
            if allowed_keys is not None:
                keys = (
                    pc.index_in(keys, pa.array(allowed_keys)).fill_null(-1).to_numpy()
                )
                matched = np.flatnonzero(keys >= 0)
                keys = keys[matched]
                positions = positions[matched]
                weights = weights[matched]
            word_indices = char_to_word[start + positions]
            yield Occurrences(
                keys, chunk.start + word_indices, weights * scales[word_indices]
            )


def subsequence_patterns() -> list[tuple[tuple[int, ...], float]]:
    """Return ``(offsets, weight)`` for each subsequence pattern, with offsets relative to its first character."""
    prefixes, patterns = [(0,)], []
    for length in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
        prefixes = [
            (*prefix, last)
            for prefix in prefixes
            for last in range(prefix[-1] + 1, length + MAX_SKIPPED_CHARS)
        ]
        patterns += [
            (prefix, GAP_DECAY ** (prefix[-1] + 1 - length))
            for prefix in prefixes
            if length in SUBSEQUENCE_LENGTHS
        ]
    return patterns


def _extract_subsequences(
    code_points: np.ndarray, remaining_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys, start positions and weights of subsequences that fit in each position's ``remaining_chars``."""
    max_span = max(SUBSEQUENCE_LENGTHS) + MAX_SKIPPED_CHARS
    padded = np.pad(code_points[: len(remaining_chars) + max_span], (0, max_span))
    valid_starts = [
        np.flatnonzero(remaining_chars > last_offset) for last_offset in range(max_span)
    ]
    parts = []
    for offsets, weight in subsequence_patterns():
        keys = np.zeros(len(remaining_chars), np.uint64)
        for offset in offsets:
            keys = (
                keys + padded[offset : offset + len(remaining_chars)]
            ) * HASH_MULTIPLIER
        positions = valid_starts[offsets[-1]]
        parts.append((keys[positions], positions, np.full(len(positions), weight)))
    return tuple(map(np.concatenate, zip(*parts)))


def _norms(lengths: np.ndarray) -> np.ndarray:
    squared_norms = sum(
        weight**2 * np.maximum(lengths - offsets[-1], 0)
        for offsets, weight in subsequence_patterns()
    )
    return np.sqrt(np.maximum(squared_norms, 1))
