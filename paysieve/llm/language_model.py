"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Starting from the uniform distribution, each order interpolates its maximum-likelihood estimate with the lower-order
model: ``P(w | h) = weight * count(h, w) / count(h) + (1 - weight) * P(w | shorter h)``. The weight depends on the count
of the context ``h``, bucketed by powers of two. To fit the weights, a fraction of the training documents is held out
("deleted") from the counts, and expectation-maximisation finds the weights that maximise their likelihood, one order
at a time. The final model counts all training documents. It stays distributed; only the weights live on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import segment_starts
from paysieve.llm.corpus import valid_utf8_text
from paysieve.llm.ngram_counts import (
    CountedBlock,
    NgramCounts,
    DocumentRole,
    CorpusTotals,
)
from paysieve.session import Workspace, releasing_shuffles, stage_table

NUM_BUCKETS = 65
# A held-out token affects a weight only through the ratio of two probabilities. Tokens are binned by the log2 of that
# ratio at this resolution, so the histogram collected to the driver is bounded regardless of corpus size.
STEPS_PER_OCTAVE = 32
MAX_OCTAVES = 64
CONVERGENCE_TOLERANCE = 1e-7


class ScoredCorpus(NamedTuple):
    """Per-row scores, and the fitted weights, indexed as ``weights[order - 1][bit length of the context count]``.

    ``scores`` has ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``score`` (the
    model's log10 probability of the text) and ``base_score`` (the same under an add-one smoothed unigram model).
    """

    scores: DataFrame
    weights: list[np.ndarray]


class _NgramEstimate(NamedTuple):
    """Per-token statistics for one order: n-gram count, maximum-likelihood estimate and context bucket."""

    counts: np.ndarray
    likelihoods: np.ndarray
    buckets: np.ndarray

    def mixed_into(
        self, lower_probs: np.ndarray | float, weights: np.ndarray
    ) -> np.ndarray:
        return lower_probs + weights[self.buckets] * (self.likelihoods - lower_probs)


def score_corpus(
    docs: DataFrame, is_training: Column, order: int = 3, deleted_share: float = 0.1
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, and score every row; other input columns are ignored.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended. A null or empty
    text has only the end token. Out-of-vocabulary words share the probability of a single unknown token. Documents
    are held out by a hash of their text, so exact duplicates never leak across the split.

    Duplicate rows and rows with a null id are each counted and scored, and texts are never truncated. With no
    training rows, every token has probability 1; with no held-out rows, every seen context has weight 0.5.
    Empty input returns no rows.
    """
    if order < 1 or not 0 < deleted_share < 1:
        raise ValueError(
            "The order must be at least 1, and the deleted share between 0 and 1."
        )
    is_held_out = (
        F.pmod(F.xxhash64(valid_utf8_text()), F.lit(2**20)) < deleted_share * 2**20
    )
    role = F.when(is_training & is_held_out, DocumentRole.DELETED.value).when(
        is_training, DocumentRole.KEPT.value
    )
    with_roles = docs.select(
        "doc_id",
        role.otherwise(DocumentRole.UNSEEN.value).alias("role"),
        valid_utf8_text().alias("text"),
    )
    with Workspace(docs.sparkSession, "ngrams") as workspace, releasing_shuffles(
        docs.sparkSession
    ):
        counts = NgramCounts(with_roles, order, workspace)
        weights = []
        for _ in range(order):
            weights.append(
                fit_interpolation_weights(*_held_out_ratios(counts, tuple(weights)))
            )
        return ScoredCorpus(
            stage_table(
                _score_documents(counts, weights, dict(with_roles.dtypes)["doc_id"]),
                "scores",
            ),
            weights,
        )


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit one interpolation weight per bucket using expectation-maximisation.

    The inputs form a histogram: ``token_counts[i]`` tokens had a context in ``buckets[i]`` and a ratio of ``ratios[i]``
    between their estimate and their lower-order probability. A pseudocount of 0.5 for each mixture component keeps
    every weight strictly between 0 and 1. Unseen contexts (bucket 0) have no estimate and get weight 0.

    Any other empty bucket takes the weight of the nearest non-empty one, preferring the lower on ties, because the
    final model also counts the held-out documents, which can move a context into that bucket. Unigrams have a single
    context, so they get the same weight regardless of their total count.
    """
    weights = np.full(NUM_BUCKETS, 0.5)
    totals = np.bincount(buckets, token_counts, NUM_BUCKETS)
    delta = 1.0
    while delta > CONVERGENCE_TOLERANCE:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        updated = (expected_counts + 0.5) / (totals + 1)
        weights, delta = updated, np.abs(updated - weights).max()
    fitted_buckets = np.flatnonzero(totals[1:]) + 1
    if len(fitted_buckets):
        weights = weights[
            fitted_buckets[
                np.abs(np.arange(NUM_BUCKETS)[:, None] - fitted_buckets).argmin(axis=1)
            ]
        ]
    weights[0] = 0
    return weights


def _iter_estimates(
    block: CountedBlock, totals: CorpusTotals
) -> Iterator[_NgramEstimate]:
    context_counts = np.full(block.lengths.sum(), totals.tokens)
    for counts in block.counts:
        yield _NgramEstimate(
            counts, counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        )
        # A token's context is the (n-1)-gram ending just before it. The start context occurs once per document.
        context_counts = np.roll(counts, 1)
        context_counts[segment_starts(block.lengths)] = totals.documents


def _held_out_ratios(
    counts: NgramCounts, lower_weights: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Build the histogram of held-out tokens that :func:`fit_interpolation_weights` needs for the next order."""
    totals = counts.kept
    bin_offset = MAX_OCTAVES * STEPS_PER_OCTAVE

    def build_histogram(block: CountedBlock) -> pa.Table:
        lower_probs = 1 / (totals.distinct_tokens + 1)
        estimates = _iter_estimates(block, totals)
        for weights in lower_weights:
            lower_probs = next(estimates).mixed_into(lower_probs, weights)
        estimate = next(estimates)
        log_ratios = np.log2(
            (estimate.likelihoods / lower_probs).clip(
                2.0**-MAX_OCTAVES, 2.0**MAX_OCTAVES
            )
        )
        token_counts = np.bincount(
            (np.rint(log_ratios * STEPS_PER_OCTAVE).astype(np.int64) + bin_offset)
            * NUM_BUCKETS
            + estimate.buckets
        )
        return pa.table(
            {
                "cell": np.flatnonzero(token_counts),
                "tokens": token_counts[token_counts > 0],
            }
        )

    partial_histograms = counts.map_deleted(
        build_histogram, "cell long, tokens long", len(lower_weights) + 1
    )
    cells, token_counts = (
        column.to_numpy()
        for column in partial_histograms.groupBy("cell")
        .sum("tokens")
        .toArrow()
        .sort_by("cell")
    )
    return (
        cells % NUM_BUCKETS,
        2.0 ** ((cells // NUM_BUCKETS - bin_offset) / STEPS_PER_OCTAVE),
        token_counts,
    )


def _score_documents(
    counts: NgramCounts, weights: Sequence[np.ndarray], id_type: str
) -> DataFrame:
    totals = counts.training

    def score_block(block: CountedBlock) -> pa.Table:
        def sum_per_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, segment_starts(block.lengths))

        columns = {"doc_id": block.doc_ids, "n_tokens": block.lengths}
        probabilities = 1 / (totals.distinct_tokens + 1)
        for order, estimate in enumerate(_iter_estimates(block, totals), 1):
            probabilities = estimate.mixed_into(probabilities, weights[order - 1])
            if order == 1:
                add_one_probs = (estimate.counts + 1) / (
                    totals.tokens + totals.distinct_tokens + 1
                )
                columns["n_known"] = sum_per_document(np.sign(estimate.counts))
                columns["train_tokens"] = np.full(len(block.lengths), totals.tokens)
                columns["base_score"] = sum_per_document(np.log10(add_one_probs))
        return pa.table(columns | {"score": sum_per_document(np.log10(probabilities))})

    metrics_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return counts.map_all(score_block, f"doc_id {id_type}, {metrics_schema}")
