"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic test data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm import queries, string_kernel, toxicity
from paysieve.llm.corpus import in_fold
from paysieve.llm.sentences import split_sentences
from paysieve.llm.string_kernel import (
    GAP_DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_SKIPPED_CHARS,
    LandmarkIndex,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_numbered_docs,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import auc, column

INSULTS = ["nincompoop", "blockhead", "scoundrel"]
HARMLESS = ["income", "block", "scout"]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (
            n,
            f"{random_text(n, 5)} {(INSULTS if n < 90 else HARMLESS)[n % 3]} {random_text(-n, 4)}.",
        )
        for n in range(400)
    ]
    labels = [(n, int(n < 90)) for n in range(400)]
    labels += [(0, 0), (None, 1), (901, 1), (902, 0), (905, 0), (906, None), (907, 7)]
    docs = with_conflicting_columns(
        documents(spark, sentences + edge_case_rows()), "toxic", "word"
    )
    return toxicity.train(
        docs, with_conflicting_columns(make_labels(spark, labels), "text")
    )


def plain_features(word):
    padded, features, sum_of_squares = f" {word} ", Counter(), 0
    for length in SUBSEQUENCE_LENGTHS:
        for positions in combinations(range(len(padded)), length):
            if (
                skipped := positions[-1] - positions[0] + 1 - length
            ) <= MAX_SKIPPED_CHARS:
                features["".join(padded[pos] for pos in positions)] += (
                    GAP_DECAY**skipped
                )
                sum_of_squares += GAP_DECAY ** (2 * skipped)
    return {
        feature: weight / max(sum_of_squares, 1) ** 0.5
        for feature, weight in features.items()
    }


@pytest.mark.parametrize("at_once", [5, 1 << 16])
def test_kernel_equals_sum_over_shared_subsequences(monkeypatch, at_once):
    monkeypatch.setattr(string_kernel, "BYTES_AT_ONCE", at_once)
    words = [
        "banana",
        "bananna",
        "",
        "a",
        "größe",
        "grösse",
        "blockhead",
        "blo0ckhead",
        "😀😀😀",
    ]
    features = list(map(plain_features, words))
    expected = np.array(
        [
            [sum(a[key] * b[key] for key in a.keys() & b.keys()) for b in features]
            for a in features
        ]
    )
    landmarks = LandmarkIndex(pa.array(words))
    coefficients = np.arange(len(words)) - 3.0
    assert landmarks.similarities(pa.array(words)) == pytest.approx(expected)
    assert landmarks.expansion(pa.array(words), coefficients) == pytest.approx(
        expected @ coefficients
    )


def test_split_sentences_splits_on_punctuation_and_newlines_and_deobfuscates():
    words, codes, lengths, sentences_per_text = split_sentences(
        pa.array(["You F.o.o.l! A d o l t, no\nless", "", "a b"])
    )
    assert words.take(codes).to_pylist() == [
        "you",
        "fool",
        "adolt",
        "no",
        "less",
        "a",
        "b",
    ]
    assert (lengths.tolist(), sentences_per_text.tolist()) == ([2, 2, 1, 2], [3, 0, 1])


def test_linear_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 8))
    costs = rng.uniform(0.5, 3, 300)
    signs = np.sign(features[:, 0] + rng.normal(size=300) / 3)
    weights = toxicity.fit_linear_svm(features, signs, costs)
    slack = np.maximum(0, 1 - signs * (features @ weights))
    assert weights == pytest.approx(2 * (costs * slack * signs) @ features, abs=1e-6)


def test_detects_obfuscated_insults_in_long_text(spark, model):
    insults = ["blockhead", "BLOCKHEAD!", "b l o c k h e a d", "b.l.o.c.k-h*e*a*d"]
    insults += ["blocxkhead", "scouundrel", "nin7compoop"]
    texts = [f"{random_text(1, 30_000)} {insult} ba." for insult in insults] + [
        random_text(1, 30_000),
        "a scout on the block",
    ]
    scores = column(model.score(make_numbered_docs(spark, texts)), "toxicity", "doc_id")
    assert [score >= 0.5 for score in scores] == [True] * len(insults) + [False, False]


def test_single_insult_is_non_toxic_only_if_labelled_so_in_training(spark, model):
    def make_text(doc_id, n_insults):
        return " scoundrel ".join(
            random_text(3 * doc_id + part, 24 // (n_insults + 1))
            for part in range(n_insults + 1)
        )

    texts = [
        make_text(doc_id, 2 if doc_id < 80 else int(doc_id < 86))
        for doc_id in range(600)
    ]
    labels = make_labels(spark, [(doc_id, int(doc_id < 80)) for doc_id in range(600)])
    lenient_model = toxicity.train(
        make_numbered_docs(spark, texts), labels, toxicity.TrainingConfig(rounds=1)
    )
    single_score, double_score = column(
        lenient_model.score(
            make_numbered_docs(spark, [make_text(700, 1), make_text(701, 2)])
        ),
        "toxicity",
        "doc_id",
    )
    assert (
        model.corroboration == 0 < lenient_model.corroboration
        and single_score < 0.5 < double_score
    )


def test_edge_case_rows_get_low_scores(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "toxicity")
    scores = column(model.score(docs), "toxicity")
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[5] == scores[6]
    assert_columns_preserved(model.score(docs), docs, "toxicity")
    assert model.score(documents(spark, [])).collect() == []
    assert (
        column(model.score(make_numbered_docs(spark, [None])), "toxicity") == scores[:1]
    )


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_uninformative_labels_yield_no_toxic_predictions(spark, marks):
    docs = make_numbered_docs(spark, ["the same words", "the same words"])
    assert (
        max(
            column(
                toxicity.train(docs, make_labels(spark, marks)).score(docs), "toxicity"
            )
        )
        < 0.5
    )


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = queries.read(spark, small_dir, "labels")
    flipped_labels = labels.withColumn(
        "toxic", F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    scores_df = queries.toxicity_scores(spark, small_dir)
    flipped_scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert column(flipped_scores_df, "score", "doc_id") == pytest.approx(
        column(scores_df, "score", "doc_id")
    )
    rows = scores_df.filter("held_out").join(labels, "doc_id").collect()
    assert auc([row.toxic for row in rows], [row.score for row in rows]) > 0.9
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.93
