"""Detect licence text in documents by patience alignment against templates.

Each batch of texts is encoded as one array of token ids. A count-based prefilter finds the regions where a
template's words are dense enough to reach the minimum coverage; it never discards a possible match. Only those
candidate regions are aligned, so an anchor word only has to be unique within its region, regardless of how long
the text is or how often it repeats the licence. No shuffle is required.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysieve.llm.batches import (
    to_code_points,
    map_column_in_batches,
    segment_indices,
    splitmix64,
    segment_starts,
)
from paysieve.llm.corpus import valid_utf8_text
from paysieve.llm.license_templates import TEMPLATES, LicenseTemplate
from paysieve.llm.patience import IndexPair, align

BYTES_PER_BATCH = 2 << 20
# Maximum span of a match in words, as a multiple of the template length.
MAX_SPAN_RATIO = 1.5


class LicenseMatch(NamedTuple):
    """A template match. Offsets are in code points; ``inserted`` counts the unaligned words inside the match."""

    license: str
    coverage: float
    start: int
    end: int
    aligned: int
    inserted: int

    def strength(self) -> float:
        """Return the match score: aligned words minus missing template words and inserted words."""
        return (
            self.aligned - (self.aligned / self.coverage - self.aligned) - self.inserted
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with every :class:`LicenseMatch` in each text, ordered by offset.

    Words are case-insensitive runs of letters and digits. Coverage is the fraction of template words that are
    aligned. When matches overlap, the highest-scoring one is kept, with ties going to the earlier template. Null
    and empty texts have no matches. Each row is scanned independently and in full, regardless of its id or length.
    Empty input gives empty output. Other columns are preserved, but an existing ``licenses`` column is replaced.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The coverage must be above 0 and at most 1.")
    if not all(any(map(str.isalnum, template.text)) for template in templates):
        raise ValueError("Every template needs at least one word.")

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, min_coverage)
        field_types = [pa.string(), pa.float64(), *[pa.int32()] * 4]
        arrow_type = pa.list_(pa.struct(list(zip(LicenseMatch._fields, field_types))))
        return (
            pa.array(scanner.scan(texts.to_pylist()), arrow_type) for texts in batches
        )

    return_type = "array<struct<license: string, coverage: double, start: int, end: int, aligned: int, inserted: int>>"
    return docs.withColumn(
        "licenses",
        map_column_in_batches(
            valid_utf8_text(), scan_batches, return_type, BYTES_PER_BATCH
        ),
    )


class _WordTokens(NamedTuple):
    """Parallel arrays with one entry per word in a batch: its hash, text index, and offsets within that text."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class LicenseScanner:
    """Matches batches of texts against templates that are encoded once as token ids."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        is_alnum = np.char.isalnum(characters)
        self._folded = np.zeros(len(characters), np.uint32)
        self._folded[is_alnum] = to_code_points(
            pc.utf8_lower(characters[is_alnum].tobytes().decode("utf-32-le")).as_py()
        )

        words = self._split(
            [
                part
                for template in templates
                for part in (template.text, template.required)
            ]
        )
        self._known, token_ids = np.unique(words.hashes, return_inverse=True)
        parts = [
            token_ids[words.texts == part].tolist()
            for part in range(2 * len(templates))
        ]
        self._templates = [
            (template.license, *encoded)
            for template, *encoded in zip(templates, parts[::2], parts[1::2])
        ]
        self._min_coverage = min_coverage

    def scan(self, texts: list[str]) -> list[list[LicenseMatch]]:
        """Return the non-overlapping licence matches for each text."""
        words = self._split(texts)
        token_ids = (
            pc.index_in(words.hashes, pa.array(self._known))
            .fill_null(len(self._known))
            .to_numpy()
        )
        known_positions = np.flatnonzero(token_ids < len(self._known))
        known_ids = token_ids[known_positions]
        is_present = np.bincount(known_ids, minlength=len(self._known)) > 0

        matches_by_text: list[list[LicenseMatch]] = [[] for _ in texts]
        for name, template, required in self._templates:
            min_aligned = math.ceil(self._min_coverage * len(template) - 1e-9)
            max_span = int(MAX_SPAN_RATIO * len(template))
            if (
                is_present[template].sum() < min_aligned
                or not is_present[required].all()
            ):
                continue
            positions = known_positions[np.isin(known_ids, template, kind="table")]
            for region in _find_candidate_regions(
                positions, words.texts[positions], min_aligned, max_span
            ):
                for pairs in _iter_alignments(
                    token_ids, region, template, min_aligned, max_span
                ):
                    if set(required) <= {
                        template[pos] for pos in _drop_isolated_matches(pairs)
                    }:
                        first = pairs[0][0]
                        last = pairs[-1][0]
                        aligned = len(pairs)
                        offsets = int(words.starts[first]), int(words.ends[last])
                        match = LicenseMatch(
                            name,
                            aligned / len(template),
                            *offsets,
                            aligned,
                            last + 1 - first - aligned,
                        )
                        matches_by_text[words.texts[first]].append(match)
        return [_drop_overlapping_matches(matches) for matches in matches_by_text]

    def _split(self, texts: list[str]) -> _WordTokens:
        folded = self._folded[to_code_points("\n".join(texts))]
        boundaries = np.flatnonzero(np.diff(folded > 0, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        offset_in_word = segment_indices(np.zeros_like(starts), ends - starts).astype(
            np.uint64
        )
        hashes = np.add.reduceat(
            splitmix64(folded[folded > 0] | (offset_in_word << 32)),
            segment_starts(ends - starts),
        )
        text_starts = segment_starts(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        return _WordTokens(
            hashes,
            text_indices,
            starts - text_starts[text_indices],
            ends - text_starts[text_indices],
        )


def _find_candidate_regions(
    positions: np.ndarray, text_indices: np.ndarray, min_aligned: int, max_span: int
) -> Iterator[range]:
    """Find runs of ``min_aligned`` positions within ``max_span`` words of one text, merging runs that overlap."""
    run_ends = positions[min_aligned - 1 :]
    run_starts = positions[: len(run_ends)]
    is_dense = (run_ends - run_starts < max_span) & (
        text_indices[min_aligned - 1 :] == text_indices[: len(run_ends)]
    )
    run_starts = run_starts[is_dense]
    run_ends = run_ends[is_dense]
    is_region_start = run_starts > np.concatenate([[-1], run_ends])[:-1]
    return map(
        range,
        run_starts[is_region_start].tolist(),
        (run_ends[np.roll(is_region_start, -1)] + 1).tolist(),
    )


def _iter_alignments(
    token_ids: np.ndarray,
    region: range,
    template: list[int],
    min_aligned: int,
    max_span: int,
) -> Iterator[list[IndexPair]]:
    """Yield the alignments of at least ``min_aligned`` words in a region, from left to right.

    Uses a sliding window of ``2 * max_span`` words with stride ``max_span``, so every match fits in some window.
    """
    while len(region) >= min_aligned:
        window, alignments = region[: 2 * max_span], []
        segments = [window]
        while segments:
            segment = segments.pop()
            words = token_ids[segment.start : segment.stop].tolist()
            if sum(map(set(words).__contains__, template)) < min_aligned:
                continue
            pairs = _densest_window(
                [(segment[i], j) for i, j in align(words, template)], max_span
            )
            if len(pairs) >= min_aligned:
                alignments.append(pairs)
                segments.append(range(segment.start, pairs[0][0]))
        yield from reversed(alignments)
        if not alignments and window.stop == region.stop:
            return
        region = range(
            alignments[0][-1][0] + 1 if alignments else region.start + max_span,
            region.stop,
        )


def _densest_window(pairs: list[IndexPair], max_span: int) -> list[IndexPair]:
    """Return the longest run of pairs that fits within ``max_span`` words of the text."""
    runs = (
        pairs[start : bisect_left(pairs, (text_pos + max_span,))]
        for start, (text_pos, _) in enumerate(pairs)
    )
    return max(runs, key=len, default=[])


def _drop_isolated_matches(pairs: list[IndexPair]) -> list[int]:
    """Return the template positions of words with an aligned neighbour in the text. A single pair is always kept."""
    aligned = {text_pos for text_pos, _ in pairs}
    return [
        template_pos
        for text_pos, template_pos in pairs
        if len(pairs) == 1 or aligned & {text_pos - 1, text_pos + 1}
    ]


def _drop_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected: list[LicenseMatch] = []
    for match in sorted(matches, key=lambda match: -round(match.strength())):
        index = bisect_left(selected, match.end, key=lambda other: other.start)
        if not index or selected[index - 1].end <= match.start:
            selected.insert(index, match)
    return selected
