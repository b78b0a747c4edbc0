"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so each byte is mapped to a printable character, and the rank file is converted
to a vocabulary and merges in that alphabet. Decoding inverts the mapping and concatenates a text's bytes before
reading them as UTF-8, because a token may contain only part of a character. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from paysieve.functions.arrow import to_list_array
from paysieve.llm.batches import (
    map_column_in_batches,
    segment_sums,
    slice_by_size,
    value_sizes,
    segment_starts,
    to_struct_array,
)
from paysieve.llm.corpus import valid_utf8_text, with_struct_fields

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Bytes of text per dictionary of deduplicated chunks, per output batch, and per tokenizer call.
BYTES_PER_DICTIONARY = 4 << 20
BYTES_PER_BATCH = 1 << 20
BYTES_PER_CALL = 1 << 12

ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a printable character: visible Latin-1 maps to itself, and the rest start at U+0100."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    }


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer without special tokens, serialized as ``tokenizers`` JSON."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a rank file with one Base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
        rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        fields = rank_file.read_bytes().split()
        return cls.of_ranks(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @classmethod
    def of_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        byte_encoder = bytes_to_unicode()
        vocab = {
            token.decode("latin-1").translate(byte_encoder): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        candidate_pairs = (
            (token[:i], token[i:]) for token in vocab for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in vocab and right in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and the offsets ``token_starts`` and ``token_ends``.

    Offsets are in code points and ends are exclusive; if a character is split across tokens, each token spans it.
    Null or empty text has no tokens. Special-token strings are treated as ordinary text. Each row is encoded
    independently, regardless of its ID or length, and empty input produces empty output.
    """

    def build_struct(codec: Codec, ids: pa.ListArray) -> pa.StructArray:
        return to_struct_array(token_ids=ids, **codec.offsets(ids))

    return with_struct_fields(
        docs, _encode_column(docs, vocabulary, build_struct, ENCODED_SCHEMA)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Characters split across tokens are reassembled. Characters truncated at either end of the list, and null or
    unknown IDs, become U+FFFD. A null or empty list decodes to an empty string.
    """
    definition_bc = df.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(definition_bc.value).decode, batches)

    decoded_bytes = map_column_in_batches(
        F.col("token_ids"), decode_batches, "binary", BYTES_PER_BATCH
    )
    return df.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and decode in one pass, for writing training data and verifying a lossless round trip.

    Also adds ``packed_ids`` (the IDs as little-endian unsigned 32-bit integers) and ``decoded_bytes``.
    """

    def build_struct(codec: Codec, ids: pa.ListArray) -> pa.StructArray:
        packed = _split_bytes(
            ids.flatten().to_numpy().astype("<u4").view(np.uint8),
            4 * segment_starts(value_sizes(ids)),
        )
        return to_struct_array(
            token_ids=ids,
            **codec.offsets(ids),
            packed_ids=packed,
            decoded_bytes=codec.decode(ids),
        )

    return with_struct_fields(
        docs,
        _encode_column(
            docs,
            vocabulary,
            build_struct,
            f"{ENCODED_SCHEMA}, packed_ids binary, decoded_bytes binary",
        ),
    )


def _encode_column(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_struct: Callable[[Codec, pa.ListArray], pa.StructArray],
    result_type: str,
) -> Column:
    definition_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition_bc.value)
        return (
            build_struct(codec, ids) for texts in batches for ids in codec.encode(texts)
        )

    return map_column_in_batches(
        valid_utf8_text(), encode_batches, result_type, BYTES_PER_DICTIONARY
    )


class Codec:
    """A per-task tokenizer with a lookup table from token ID to bytes."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocab = self._tokenizer.get_vocab()
        byte_decoder = {ord(char): byte for byte, char in bytes_to_unicode().items()}
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._tokens = pa.array(token_bytes, pa.binary())
        self._sizes = value_sizes(self._tokens)
        is_continuation = np.frombuffer(b"".join(token_bytes), np.uint8) & 0xC0 == 0x80
        self._characters_begun = segment_sums(~is_continuation, self._sizes)
        self._characters_touched = (
            self._characters_begun + is_continuation[segment_starts(self._sizes)]
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the texts' token IDs in consecutive batches, tokenizing each distinct chunk only once."""
        chunks, chunk_counts = _split_into_chunks(texts)
        encoded_chunks = self._encode_chunks(chunks.dictionary)
        chunk_offsets = segment_starts(chunk_counts)
        for rows in slice_by_size(value_sizes(texts), BYTES_PER_BATCH):
            ids = encoded_chunks.take(
                chunks.indices.slice(
                    chunk_offsets[rows.start], chunk_counts[rows].sum()
                )
            )
            yield to_list_array(
                segment_sums(value_sizes(ids), chunk_counts[rows]), ids.flatten()
            )

    def offsets(self, id_lists: pa.ListArray) -> dict[str, pa.ListArray]:
        """Return the start and end character offsets of each token within its text."""
        ids = id_lists.flatten().to_numpy()
        lengths = value_sizes(id_lists)
        lead_byte_counts = self._characters_begun[ids]
        ends = np.cumsum(lead_byte_counts) - np.repeat(
            segment_starts(segment_sums(lead_byte_counts, lengths)), lengths
        )
        bounds = {
            "token_starts": ends - self._characters_touched[ids],
            "token_ends": ends,
        }
        return {
            name: to_list_array(lengths, positions.astype(np.int32))
            for name, positions in bounds.items()
        }

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        token_bytes = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        return pc.binary_join(to_list_array(value_sizes(id_lists), token_bytes), b"")

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Encode multiple chunks per tokenizer call; concatenated chunks are still split at every word start."""
        data = _to_byte_array(chunks)
        sizes = value_sizes(chunks)
        starts = segment_starts(sizes)
        is_call_start = (
            ~_is_word_start(data)[starts]
            | (sizes == 1)
            | (np.diff(starts // BYTES_PER_CALL, prepend=-1) > 0)
        )
        encoded = (
            np.array(
                self._tokenizer.encode_batch_fast(
                    [text.decode()], add_special_tokens=False
                )[0].ids,
                np.int32,
            )
            for text in _split_bytes(data, starts[is_call_start]).to_pylist()
        )
        ids = np.concatenate([np.empty(0, np.int32), *encoded])
        cumulative_token_counts = np.searchsorted(
            np.cumsum(self._sizes[ids]), starts + sizes, side="right"
        )
        return to_list_array(np.diff(cumulative_token_counts, prepend=0), ids)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at word starts and return the dictionary-encoded chunks and the chunk count per text."""
    data = _to_byte_array(texts)
    sizes = value_sizes(texts)
    is_chunk_start = _is_word_start(data)
    # A trailing space in one text must not count as the start of the next text's first word.
    is_chunk_start[np.cumsum(sizes)[sizes > 0] - 1] = False
    is_chunk_start[segment_starts(sizes)[sizes > 0]] = True
    starts = np.flatnonzero(is_chunk_start)
    return _split_bytes(data, starts).dictionary_encode(), np.diff(
        np.searchsorted(starts, np.cumsum(sizes)), prepend=0
    )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Flag spaces followed by a byte that cannot start whitespace; ``SPLIT_PATTERN`` always starts a match there."""
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[list(WHITESPACE_LEAD_BYTES)] = False
    is_start = data == ord(" ")
    is_start[:-1] &= is_non_whitespace[data[1:]]
    is_start[-1:] = False
    return is_start


def _to_byte_array(texts: pa.Array) -> np.ndarray:
    joined = pc.binary_join(
        to_list_array(np.array([len(texts)]), texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def _split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
