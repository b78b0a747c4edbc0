"""Tests for PII detection and masking. All names, addresses and numbers are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
import unicodedata
from collections import Counter
from itertools import product

from paysieve.llm import queries
from paysieve.llm.sanitisation import sanitise
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    to_sorted_tuples,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_terms(text):
    separators = {
        ord(character): " "
        for character in set(text)
        if unicodedata.category(character)[0] not in "LMN"
    }
    return {
        match.span(): match[0].lower()
        for match in re.finditer("[^ ]+", text.translate(separators))
    }


def reference_term_spans(texts):
    """Return the spans of each text's identifying terms, using PMI over all entity-term co-occurrences."""
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    maskable_terms = []
    for text in texts:
        masked_text, entities = text, set()
        for kind, start, end in reference_spans(text):
            value = text[start:end]
            entities.add(
                (
                    kind,
                    (
                        tuple(extract_digits(value))
                        if kind in ("card", "phone")
                        else value.lower()
                    ),
                )
            )
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        maskable_terms.append(reference_terms(masked_text) if entities else {})
        terms = {*reference_terms(text).values(), *maskable_terms[-1].values()}
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
    identifying_terms = set()
    for (entity, term), count in pair_counts.items():
        prior = entity_counts[entity] / len(texts)
        if math.log(count / term_counts[term] / prior) > 0.9 * -math.log(prior):
            identifying_terms.add(term)
    return [
        [span for span, term in terms.items() if term in identifying_terms]
        for terms in maskable_terms
    ]


def test_query_matches_reference_regexes_without_python_udfs(spark, small_dir):
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.personal_data_spans(spark, small_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_query_masks_terms_only_in_documents_with_an_entity(spark, small_dir):
    rows = queries.personal_data_spans(spark, small_dir).collect()
    rows_with_terms = [row for row in rows if row.n_term]
    assert rows_with_terms
    for row in rows_with_terms:
        assert row.spans.count("term:") == row.n_term and any(
            row[f"n_{kind}"] for kind in REFERENCE_RULES
        )
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    for row, expected_spans in zip(
        rows, reference_term_spans([texts[row.doc_id] or "" for row in rows])
    ):
        assert re.findall("term:[0-9:]+", row.spans) == [
            f"term:{start}:{end}" for start, end in expected_spans
        ]


def test_fuzzed_and_edge_case_texts_match_reference_spans(spark):
    fragments = [
        *"a.@+- (é😀_7",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0001",
        "4111111111111111",
        "+1 202 555 0100",
        "\ufeff",
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=12))) for i in range(400)
    ] + edge_case_rows()
    rows += [
        (None, "a@b.c"),
        (950, "x@y.zz"),
        (950, "x@y.zz"),
        (951, "1 " * 30_000),
        (952, "to u@v.ww, " * 3000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "mentions", "_mentions_0", "term"
    )
    result = sanitise(docs)
    actual = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.kind != "term"])
        for row in result.select("doc_id", "spans").collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert_columns_preserved(result, docs, "spans")


def test_document_with_many_emails_is_fully_masked(spark):
    (row,) = sanitise(
        make_numbered_docs(
            spark, ["".join(f"é {i}@example.com, " for i in range(50_000))]
        )
    ).collect()
    assert row.sanitised == "é [EMAIL], " * 50_000
    assert row.text[row.spans[-1].start : row.spans[-1].end] == "49999@example.com"


def test_identifying_terms_are_generalised_or_removed(spark):
    padding = " and so on" * 30
    texts = [
        f"😀 Ask Kowalski of Zyxton at JK@example.com today{padding} says kowalski",
        "Write to Kowalski, Zyxton: jk@example.com",
        "Only once is Quux beside once@example.com",
        *["Copies of Corge prove nothing about copy@example.com"] * 3,
        "Overlapping 1.2.3.4@example.com and +1 (202) 555-0100.",
        *(f"Ask or write to the koala of number {i} at noon today" for i in range(200)),
    ]
    rows = sanitise(make_numbered_docs(spark, texts)).orderBy("doc_id").collect()
    assert [row.sanitised for row in rows[:7]] == [
        f"😀 Ask Ko* of [REMOVED] at [EMAIL] today{' and [REMOVED] [REMOVED]' * 30} [REMOVED] ko*",
        "Write to Ko*, [REMOVED]: [EMAIL]",
        "[REMOVED] [REMOVED] [REMOVED] [REMOVED] [REMOVED] [EMAIL]",
        *["Co* of Co* [REMOVED] no* [REMOVED] [EMAIL]"] * 3,
        "[REMOVED] [EMAIL] and [PHONE].",
    ]
    span_texts = [texts[0][span.start : span.end] for span in rows[0].spans]
    assert span_texts == [
        "Kowalski",
        "Zyxton",
        "JK@example.com",
        *["so", "on"] * 30,
        "says",
        "kowalski",
    ]
    assert all(row.sanitised == row.text and row.spans == [] for row in rows[7:])


def test_term_from_single_or_duplicated_document_is_identifying(spark):
    texts = [
        "Ask Quux at q@example.com",
        *["Ask Zyxton at z@example.com"] * 3,
        *["Ask at noon"] * 50,
    ]
    rows = sanitise(make_numbered_docs(spark, texts)).orderBy("doc_id").collect()
    assert [row.sanitised for row in rows] == ["Ask [REMOVED] at [EMAIL]"] * 4 + texts[
        4:
    ]


def test_identifying_terms_are_masked_regardless_of_position(spark):
    body = " ask at noon" * 50
    expected_by_text = {
        f"Quux{body} q@example.com": f"[REMOVED]{body} [EMAIL]",
        "ask Zyxton4111111111111111": "ask [REMOVED][CARD]",
        "".join(f"Xy{i} {i}@example.com, " for i in range(5000)): "[REMOVED] [EMAIL], "
        * 5000,
    }
    rows = (
        sanitise(make_numbered_docs(spark, [*expected_by_text, *[body] * 50]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in rows] == [*expected_by_text.values(), *[body] * 50]


def test_entity_in_every_document_has_no_identifying_terms(spark):
    result = sanitise(
        make_numbered_docs(spark, ["one word a@b.cc", "another word a@b.cc"])
    ).orderBy("doc_id")
    assert [row.sanitised for row in result.collect()] == [
        "one word [EMAIL]",
        "another word [EMAIL]",
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
