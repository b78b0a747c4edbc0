"""Sentence splitting and word normalisation, including removal of common obfuscations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import segment_sums, split_words, segment_starts

MIN_SPACED_LETTERS = 3


class TokenizedSentences(NamedTuple):
    """A tokenised batch: its vocabulary, each word's vocabulary index, words per sentence and sentences per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Tokenise the texts into sentences, splitting after ``.``, ``!``, ``?`` or a line feed.

    Words are lower-cased and stripped of non-alphanumeric characters, so ``I.d.i.o.t`` is one word. Runs of
    single letters, such as ``i d i o t``, are also merged into one word.
    """
    tokens, codes, lengths = split_words(pc.replace_substring(texts, "\n", ". "))
    is_sentence_end = pc.is_in(
        pc.utf8_slice_codeunits(tokens, -1), pa.array(list(".!?"))
    ).to_numpy(zero_copy_only=False)
    is_sentence_start = np.roll(is_sentence_end[codes], 1)
    is_sentence_start[segment_starts(lengths)[lengths > 0]] = True

    normalised = _keep_alphanumeric(tokens).dictionary_encode()
    vocabulary, codes, keep_mask = _join_spaced_letters(
        normalised.dictionary, normalised.indices.to_numpy()[codes], is_sentence_start
    )
    codes = codes[keep_mask]
    is_sentence_start = is_sentence_start[keep_mask]
    lengths = segment_sums(keep_mask, lengths)
    return TokenizedSentences(
        vocabulary,
        codes,
        np.diff(np.flatnonzero(is_sentence_start), append=len(codes)),
        segment_sums(is_sentence_start, lengths),
    )


def _keep_alphanumeric(tokens: pa.Array) -> pa.Array:
    trimmed = pc.ascii_rtrim(pc.utf8_lower(tokens), ".,!?")
    needs_cleanup = pc.invert(pc.utf8_is_alnum(trimmed))
    return pc.replace_with_mask(
        trimmed,
        needs_cleanup,
        pc.replace_substring_regex(trimmed.filter(needs_cleanup), r"[^\pL\pN]+", ""),
    )


def _join_spaced_letters(
    vocabulary: pa.Array, codes: np.ndarray, is_sentence_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge each run of single letters into its first position; return the vocabulary, codes and a keep mask."""
    is_single_char = (pc.utf8_length(vocabulary).to_numpy() == 1)[codes]
    positions = np.flatnonzero(is_single_char)
    is_run_start = is_sentence_start[positions] | ~is_single_char[positions - 1]
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(positions))
    positions = positions[np.repeat(run_lengths >= MIN_SPACED_LETTERS, run_lengths)]
    run_lengths = run_lengths[run_lengths >= MIN_SPACED_LETTERS]
    merged_words = pc.binary_join(
        to_list_array(run_lengths, vocabulary.take(codes[positions])), ""
    )

    keep_mask = np.ones(len(codes), bool)
    run_starts = positions[segment_starts(run_lengths)]
    keep_mask[positions] = False
    keep_mask[run_starts] = True
    codes[run_starts] = len(vocabulary) + np.arange(len(run_lengths))
    return pa.concat_arrays([vocabulary, merged_words]), codes, keep_mask
