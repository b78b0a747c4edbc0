"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

IndexPair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[IndexPair]:
    """Return ``(text index, template index)`` pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept.
    The gaps between anchors are aligned recursively, since a word may be unique within a gap but not overall. If
    every shared word in a gap repeats, the first occurrence of the rarest one is used as the anchor.
    """
    pairs: list[IndexPair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        # Extend anchors over adjacent matching words to keep the alignment compact.
        while (
            text_gap
            and template_gap
            and template_gap.start > 0
            and text[text_gap[0]] == template[template_gap[0]]
        ):
            pairs.append((text_gap[0], template_gap[0]))
            text_gap = text_gap[1:]
            template_gap = template_gap[1:]
        while (
            text_gap
            and template_gap
            and template_gap.stop < len(template)
            and text[text_gap[-1]] == template[template_gap[-1]]
        ):
            pairs.append((text_gap[-1], template_gap[-1]))
            text_gap = text_gap[:-1]
            template_gap = template_gap[:-1]
        anchors = (
            _find_anchors(
                _index_positions(text, text_gap),
                _index_positions(template, template_gap),
            )
            if text_gap and template_gap
            else []
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_gap.start - 1, template_gap.start - 1),
                *anchors,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return the longest subsequence that is strictly increasing in the second element, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_positions(
    words: Sequence[Hashable], index_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in index_range:
        positions[words[position]].append(position)
    return positions


def _find_anchors(
    text_index: dict[Hashable, list[int]], template_index: dict[Hashable, list[int]]
) -> list[IndexPair]:
    shared_positions = (
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    )
    candidates = [
        (len(text_hits) * len(template_hits), text_hits[0], template_hits[0])
        for text_hits, template_hits in shared_positions
    ]
    unique_pairs = [
        (text_pos, template_pos)
        for num_pairings, text_pos, template_pos in candidates
        if num_pairings == 1
    ]
    return (
        longest_increasing_subsequence(unique_pairs)
        if unique_pairs or not candidates
        else [min(candidates)[1:]]
    )
