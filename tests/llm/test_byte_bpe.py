from __future__ import annotations

import base64
import hashlib
import os
import struct
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paysieve.llm import byte_bpe, queries
from paysieve.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, Codec, Vocabulary
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    to_sorted_tuples,
    edge_case_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"ab é漢😀1'.\n\t\r\x00\x1c\x85\u00a0\u2003\u3000\u180e\ufeff"]
TEXT_FRAGMENTS += ["  ", "'s", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary.definition)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizers(codec, library, by_ranks, texts):
    (ids,) = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(by_ranks, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]
    starts, ends = (offsets.to_pylist() for offsets in codec.offsets(ids).values())
    assert [list(zip(*bounds)) for bounds in zip(starts, ends)] == [
        library.encode(text).offsets for text in texts
    ]


def test_encoding_matches_tiktoken_across_unicode_scripts(codec, by_ranks):
    characters = (
        chr(code_point)
        for code_point in [*range(0x3100), *range(0x3100, sys.maxunicode, 37)]
    )
    texts = [
        f"a{c} {c}1{c}  {c}'s"
        for c in characters
        if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    assert [
        ids for batch in codec.encode(pa.array(texts)) for ids in batch.to_pylist()
    ] == list(map(by_ranks, texts))


def test_token_digests_query_hashes_token_ids_and_text(spark, tiny_dir, by_ranks):
    def expected_row(doc_id, text):
        ids = by_ranks(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert to_sorted_tuples(queries.token_digests(spark, tiny_dir)) == to_sorted_tuples(
        expected_row(*row) for row in docs
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "token_ids", "decoded"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    assert to_sorted_tuples(result.select("doc_id", "decoded")) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert_columns_preserved(result, docs, "token_ids", "decoded")


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, vocabulary, by_ranks
):
    emoji_ids = by_ranks("😀")
    assert len(emoji_ids) > 1
    id_lists = [emoji_ids, emoji_ids[:-1], [*by_ranks("a"), 10**6, None, -1], [], None]
    df = spark.createDataFrame(
        enumerate(id_lists), "number int, token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.decode(df, vocabulary).collect()]
    assert decoded == ["😀", "\ufffd", "a\ufffd\ufffd\ufffd", "", ""]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of_ranks({b"a": 0})
