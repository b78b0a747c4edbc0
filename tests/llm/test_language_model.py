from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm import ngram_counts, queries
from paysieve.llm.language_model import fit_interpolation_weights, score_corpus
from tests.llm.support import (
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import simulate_executor_loss

BEGIN, END = object(), object()


def trigrams(text):
    tokens = [BEGIN, BEGIN, *split_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:2] for ngram in ngrams for start in range(3)
        )
        self.tokens = len(ngrams)
        self.distinct = len({ngram[2] for ngram in ngrams})

    def probability(self, ngram, weights):
        prob = 1 / (self.distinct + 1)
        for start, bucket_weights in zip((2, 1, 0), weights):
            if context_count := self.contexts[ngram[start:2]]:
                prob += bucket_weights[context_count.bit_length()] * (
                    self.counts[ngram[start:]] / context_count - prob
                )
        return prob

    def row(self, text, weights):
        counts = [self.counts[ngram[2:]] for ngram in trigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (self.tokens + self.distinct + 1))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(ngram, weights)) for ngram in trigrams(text)
        )
        return len(counts), sum(map(bool, counts)), self.tokens, base_score, score


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(40):
        words.append(
            (3 * words[-2] + words[-1] + 1) % 23
            if rng.random() < 0.8
            else rng.randrange(23)
        )
    return " ".join(f"W{word}" for word in words)


def test_scores_and_weights_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "BYTES_PER_BLOCK", 5000)
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_SHARD", 4000)
    rows = [
        (seed, generate_markov_text(seed)) for seed in range(300)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "role", "block", "score")
    scores, weights = score_corpus(docs, F.col("doc_id") % 4 != 0, deleted_share=0.25)
    simulate_executor_loss(spark)

    model = ReferenceModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    )
    expected_rows = sorted(
        (str(doc_id), *model.row(text, weights)) for doc_id, text in rows
    )
    for actual, expected in zip(
        sorted((str(row[0]), *row[1:]) for row in scores.collect()),
        expected_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-9
        )

    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1] + ["unknown"]
    for context in ((BEGIN, BEGIN), ("w0", "w1"), ("never", "w5")):
        assert sum(
            model.probability((*context, word), weights) for word in vocabulary
        ) == pytest.approx(1)

    deleted_split_expr = "pmod(xxhash64(nvl(text, '')), 1048576) < 262144"
    train_rows = (
        docs.filter("doc_id % 4 != 0").selectExpr("text", deleted_split_expr).collect()
    )
    retained_model = ReferenceModel(
        text for text, is_deleted in train_rows if not is_deleted
    )
    deleted_ngrams = [
        ngram
        for text, is_deleted in train_rows
        if is_deleted
        for ngram in trigrams(text)
    ]

    def log_likelihood(trigram_weights):
        return sum(
            math.log(retained_model.probability(ngram, [*weights[:2], trigram_weights]))
            for ngram in deleted_ngrams
        )

    assert log_likelihood(weights[2]) > max(
        log_likelihood(weights[2] ** 1.3), log_likelihood(weights[2] ** 0.7)
    )


def test_expectation_maximisation_recovers_bucket_weights():
    weights = fit_interpolation_weights(
        np.array([1, 1, 2, 2]),
        np.array([1e12, 0, 1e12, 0]),
        np.array([3e5, 7e5, 9e5, 1e5]),
    )
    assert weights[:4] == pytest.approx([0, 0.3, 0.9, 0.9], abs=1e-5)


def test_empty_bucket_falls_back_to_nearest_fitted_weight():
    buckets = np.array([0, 3, 3, 7, 7])
    ratios = np.array([0, 1e12, 0, 1e12, 0])
    weights = fit_interpolation_weights(
        buckets, ratios, np.array([1e6, 3e5, 7e5, 9e5, 1e5])
    )
    assert weights == pytest.approx([0] + [0.3] * 5 + [0.9] * 59, abs=1e-5)


def test_uses_fitted_unigram_weight_when_token_count_crosses_bucket_boundary(spark):
    texts = [f"{'the ' * 37}w{i % 7} w{i % 11} w{i % 13}" for i in range(100)]
    docs = make_numbered_docs(spark, texts)
    is_retained = F.pmod(F.xxhash64("text"), F.lit(2**20)) >= 0.1 * 2**20
    retained_model = ReferenceModel(
        row.text for row in docs.filter(is_retained).collect()
    )
    full_model = ReferenceModel(texts)
    assert retained_model.tokens < 4096 <= full_model.tokens

    scores, (weights,) = score_corpus(docs, F.lit(True), order=1)
    fitted_weight = weights[retained_model.tokens.bit_length()]
    expected = [
        full_model.row(text, [np.full_like(weights, fitted_weight)])[-1]
        for text in texts
    ]
    assert fitted_weight > 0.9
    assert [row.score for row in scores.orderBy("doc_id").collect()] == pytest.approx(
        expected, rel=1e-9
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, small_dir):
    rows = queries.language_model_scores(spark, small_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }


def test_handles_empty_training_set_and_empty_corpus(spark):
    scores = score_corpus(
        make_numbered_docs(spark, ["a b", None]), F.lit(False), order=2
    ).scores
    assert sorted(scores.collect()) == [(0, 3, 0, 0, 0.0, 0.0), (1, 1, 0, 0, 0.0, 0.0)]
    assert (
        score_corpus(documents(spark, []), F.lit(True), order=1).scores.collect() == []
    )
