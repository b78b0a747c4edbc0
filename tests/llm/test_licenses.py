from __future__ import annotations

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysieve.llm import license_templates, queries
from paysieve.llm.license_templates import TEMPLATES, LicenseTemplate
from paysieve.llm.licenses import LicenseScanner, scan_licenses
from paysieve.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

DECLARATIONS = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-rights-reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, 0.8)


@given(st.permutations(range(8)))
def test_patience_sorting_finds_a_longest_increasing_subsequence(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(subseq)
        for size in range(9)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert actual in increasing and len(actual) == max(map(len, increasing))


@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool(set(text) & set(template))
    assert align(text, text) == [(pos, pos) for pos in range(len(text))]


def test_align_matches_repeated_word_when_unique_within_gap():
    assert align("x the y cat z the w".split(), "a the b cat c the d".split()) == [
        (1, 1),
        (3, 3),
        (5, 5),
    ]


def test_each_template_matches_only_itself_with_full_coverage(scanner):
    texts = [
        f"😀 the of {random_text(1, 50)}\n{template.text.upper()}\n{random_text(2, 50)} and the"
        for template in TEMPLATES
    ]
    for template, text, matches in zip(TEMPLATES, texts, scanner.scan(texts)):
        assert [(match.license, match.coverage) for match in matches] == [
            (template.license, 1.0)
        ]
        assert text[matches[0].start : matches[0].end] == template.text.upper().strip(
            " \n./"
        )


def test_small_edits_lower_coverage_and_large_edits_prevent_match(scanner):
    words = license_templates.MIT.split()
    edited = " ".join(
        "// changed" if pos % 10 == 5 else word for pos, word in enumerate(words)
    )
    (match,), truncated_matches, reordered_matches = scanner.scan(
        [edited, " ".join(words[:45]), " ".join(sorted(words))]
    )
    assert (
        match.license == "MIT" and 0.85 < match.coverage < 0.95 and match.inserted > 0
    )
    assert truncated_matches == reordered_matches == []


def test_finds_repeated_and_adjacent_licenses(scanner):
    line = "Released under the MIT License. "
    texts = [
        line * 500,
        license_templates.MIT * 3,
        f"{line}All rights reserved. Licensed under CC BY-SA 4.0. {line}",
    ]
    names = [[match.license for match in matches] for matches in scanner.scan(texts)]
    assert names == [
        ["MIT"] * 500,
        ["MIT"] * 3,
        ["MIT", "All-rights-reserved", "CC-BY-SA-4.0", "MIT"],
    ]


def test_no_match_without_required_word_or_across_texts(scanner):
    assert scanner.scan(
        ["Released under the Acme License. MIT", "All rights", "reserved"]
    ) == [[], [], []]


def test_scan_licenses_handles_edge_cases_and_custom_templates(spark):
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(3, 80_000)} Nur für den EIGENEN Gebrauch"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "licenses")
    result = scan_licenses(
        docs, [LicenseTemplate("Private", "NUR FÜR den eigenen Gebrauch")]
    )
    actual = [
        (row.doc_id, [match.license for match in row.licenses])
        for row in result.collect()
    ]
    assert actual == [
        (doc_id, ["Private"] if doc_id == 1 else []) for doc_id, _ in rows
    ]
    assert_columns_preserved(result, docs, "licenses")
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [(1, None)])).first().licenses == []


def test_query_finds_declared_licenses_without_false_positives(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents")
    rows = queries.license_findings(spark, small_dir).join(docs, "doc_id").collect()
    assert any(row.n_matches for row in rows)
    for row in rows:
        declared = {name for phrase, name in DECLARATIONS.items() if phrase in row.text}
        assert declared <= {match.split(":")[0] for match in row.matches.split(",")}
        assert not row.n_matches or "icense" in row.text or "rights" in row.text
