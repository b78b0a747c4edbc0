"""Toxicity scoring using a support vector machine with a subsequence string kernel and Nyström landmarks.

The SVM uses multiple-instance learning (Andrews et al., 2002): each labelled sentence is a bag of words, classified
by its highest-margin word. Words are compared with :mod:`~paysieve.llm.string_kernel`, which is robust to inserted
characters, and a few hundred landmark words approximate the kernel with explicit features (Williams and Seeger, 2001).

When a label applies to a longer text, all sentences of a clean text are treated as clean. In a toxic text, the
highest-margin sentence is treated as toxic, as is any other that the model already flags. In each round, executors
select the highest-margin word of every labelled sentence under the current model, and the SVM is refitted on those
words. Finally, the labels are used to tune how much the second-highest word margin contributes to a text's score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.batches import (
    hash_words,
    map_column_in_batches,
    segment_sums,
    slice_by_size,
    value_sizes,
    segment_starts,
)
from paysieve.llm.corpus import valid_utf8_text
from paysieve.llm.sentences import TokenizedSentences, split_sentences
from paysieve.llm.string_kernel import LandmarkIndex
from paysieve.operators.frames import union_all
from paysieve.session import Workspace

BYTES_PER_BATCH = 4 << 20
# Maximum number of words collected per label in each round, and maximum length of a training word.
WORDS_PER_ROUND = 2000
MAX_TRAINING_WORD_LENGTH = 64
# Size of the frequent-word pool for the initial clean examples: its most frequent words and those most like toxic ones.
NUM_COMMON_WORDS = 20_000
# A word can be a toxic example only if it is at least this many times as frequent in toxic texts as in clean ones.
MIN_ODDS = 30
# Data augmentation: each toxic word is also added with an extra character inserted, at this fraction of its weight.
OBFUSCATED_WORD_WEIGHT = 0.1
# Steepness of the sigmoid that maps margins to scores; a margin of +1 scores about 0.95.
SIGMOID_SLOPE = 3.0
MAX_NEWTON_STEPS = 200
CORROBORATION_GRID = (0.0, 0.2, 0.4, 0.5, 0.6)

WeightedWords = dict[str, float]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    :param max_documents: Maximum number of labelled ids to train on, half per label, sampled by hash.
    :param landmarks: Number of words spanning the feature space: toxic words and the clean words most similar to them.
    :param rounds: Number of iterations of selecting the highest-margin words and refitting the SVM.
    :param cost: The SVM's penalty for margin violations (``C``).
    """

    max_documents: int = 8000
    landmarks: int = 600
    rounds: int = 3
    cost: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM in which a word's margin is ``bias`` plus the weighted sum of its similarities to the landmarks.

    A text's margin is the weighted mean of its top two word margins, with weight ``corroboration`` on the second.
    """

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float
    corroboration: float = 0.0

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the margin of each normalised word; a positive margin means toxic."""
        return self.landmarks.expansion(words, self.coefficients) + self.bias

    def worst_two(self, sentences: TokenizedSentences) -> np.ndarray:
        """Return each text's top two word margins. A one-word text repeats its margin; an empty one gets the bias."""
        margins = self.margins(sentences.vocabulary)[sentences.codes]
        word_counts = segment_sums(sentences.lengths, sentences.per_text)
        top_margins = np.full((len(word_counts), 2), self.bias)
        has_words = word_counts > 0
        for rank in range(2):
            max_indices = _segment_argmax(margins, word_counts[has_words])
            top_margins[has_words, rank], margins[max_indices] = (
                margins[max_indices],
                -np.inf,
            )
        top_margins[word_counts == 1, 1] = top_margins[word_counts == 1, 0]
        return top_margins

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` score between 0 and 1; a text is toxic at 0.5 or above.

        The score depends only on the text, which is never truncated. Null or blank text is scored from the bias
        alone. No shuffle is needed, identical texts get identical scores, and empty input produces empty output.
        Other columns pass through, and an existing ``toxicity`` column is overwritten.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                margins = self.worst_two(split_sentences(texts)) * [
                    1 - self.corroboration,
                    self.corroboration,
                ]
                yield pa.array(
                    (1 + np.tanh(SIGMOID_SLOPE * margins.sum(axis=1) / 2)) / 2
                )

        return docs.withColumn(
            "toxicity",
            map_column_in_batches(
                valid_utf8_text(), score_batches, "double", BYTES_PER_BATCH
            ),
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the sentences or texts in ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Other labels and null ids are ignored. An id with both labels is treated as toxic, and rows are deduplicated by
    id, keeping the maximum text. If no word separates toxic from clean texts, the model classifies everything as clean.
    """
    model = ToxicityModel(LandmarkIndex(pa.array([], pa.string())), np.zeros(0), -1.0)
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sample_df = workspace.stage(
            _sample_labelled_texts(docs, labels, config.max_documents)
        )
        counts_df = workspace.stage(_word_counts(sample_df))
        toxic_total, clean_total, vocab_size = counts_df.agg(
            F.sum("toxic"), F.sum("clean"), F.count("*")
        ).first()
        if not toxic_total or not clean_total:
            return model
        # Duplicate texts add no evidence, so cap each word's support at its number of distinct contexts.
        word_stats_df = counts_df.select(
            "*",
            (
                F.col("toxic") / toxic_total >= MIN_ODDS * F.col("clean") / clean_total
            ).alias("leans"),
            F.least(F.col("toxic") + F.col("clean"), "contexts").alias("support"),
        )
        # Above this support, fewer than one word in the vocabulary is expected to skew toxic by chance.
        support_threshold = math.log(vocab_size) / math.log(
            1 + clean_total / toxic_total
        )
        margin_fn, clean_words = (
            _initial_margin_fn(word_stats_df, support_threshold),
            {},
        )
        for _ in range(config.rounds):
            toxic_words, hard_negatives = _select_top_margin_words(
                sample_df, word_stats_df, margin_fn
            )
            if not toxic_words:
                return model
            clean_words = (
                hard_negatives | clean_words
                if clean_words
                else _find_similar_words(word_stats_df, toxic_words)
            )
            model = _fit_model(toxic_words, clean_words, config)
            margin_fn = model.margins
        return replace(model, corroboration=_tune_corroboration(sample_df, model))


def fit_linear_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights minimising ``|w|^2 / 2`` plus the ``costs``-weighted squared hinge loss (Newton's method)."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ np.square(
            np.maximum(0, 1 - targets * (features @ weights))
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        violates_margin = targets * (features @ weights) < 1
        weighted_features = features[violates_margin].T * costs[violates_margin]
        hessian = (
            weighted_features @ features[violates_margin] + np.eye(len(weights)) / 2
        )
        optimum = np.linalg.solve(hessian, weighted_features @ targets[violates_margin])
        step = optimum - weights
        prev_loss = objective(weights)
        while objective(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - objective(weights) <= 1e-9 * prev_loss:
            return weights
    raise RuntimeError(
        f"The support vector machine did not converge in {MAX_NEWTON_STEPS} steps."
    )


def _fit_model(
    toxic_words: WeightedWords, clean_words: WeightedWords, config: TrainingConfig
) -> ToxicityModel:
    """Fit the SVM, using the first words of each class as landmarks."""
    landmarks = LandmarkIndex(
        pa.array(
            [*islice(toxic_words, config.landmarks // 2), *clean_words][
                : config.landmarks
            ]
        )
    )
    # After whitening, the dot product equals the kernel within the span of the landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(landmarks.similarities(landmarks.words))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    obfuscated = {
        f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}": weight
        for word, weight in toxic_words.items()
    }
    examples = (
        toxic_words
        | {word: weight * OBFUSCATED_WORD_WEIGHT for word, weight in obfuscated.items()}
        | clean_words
    )
    features = landmarks.similarities(pa.array(list(examples))) @ whitening
    targets = np.array([-1.0 if word in clean_words else 1.0 for word in examples])
    costs = config.cost * np.array(list(examples.values()))
    weights = fit_linear_svm(
        np.column_stack([features, np.ones(len(features))]), targets, costs
    )
    return ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _tune_corroboration(sample_df: DataFrame, model: ToxicityModel) -> float:
    """Return the grid value that misclassifies the fewest labelled texts, preferring the smallest on ties."""
    grid = np.array(CORROBORATION_GRID)

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, sentences in _labelled_sentences(batches):
            predicted_toxic = model.worst_two(sentences) @ [1 - grid, grid] >= 0
            yield pa.record_batch(
                {
                    "share": grid,
                    "errors": (predicted_toxic != is_toxic[:, None]).sum(axis=0),
                }
            )

    error_counts = (
        sample_df.mapInArrow(count_errors, "share double, errors long")
        .groupBy("share")
        .sum("errors")
        .collect()
    )
    return min((count, corroboration) for corroboration, count in error_counts)[1]


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    valid_labels_df = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(toxic) == 1).alias("toxic"))
    )
    matched_df = valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_ids_df = union_all(
        matched_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size // 2)
        for label in (False, True)
    )
    texts_df = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    return (
        texts_df.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _labelled_sentences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TokenizedSentences]]:
    for batch in batches:
        for chunk in slice_by_size(value_sizes(batch["text"]), BYTES_PER_BATCH):
            yield batch["toxic"][chunk].to_numpy(zero_copy_only=False), split_sentences(
                batch["text"][chunk]
            )


def _word_counts(sample_df: DataFrame) -> DataFrame:
    """Return per ``word`` its ``toxic`` and ``clean`` text counts and approximate count of distinct preceding words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, (
            vocabulary,
            codes,
            lengths,
            sentences_per_text,
        ) in _labelled_sentences(batches):
            token_to_text = np.repeat(
                np.arange(len(is_toxic)), segment_sums(lengths, sentences_per_text)
            )
            text_idx, word_idx = np.divmod(
                pc.unique(token_to_text * len(vocabulary) + codes).to_numpy(),
                len(vocabulary),
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    word_idx[is_toxic[text_idx] == label], minlength=len(vocabulary)
                )
                for label in (True, False)
            )
            context_bitmaps = np.zeros(len(vocabulary), np.uint64)
            np.bitwise_or.at(
                context_bitmaps,
                codes,
                (1 << hash_words(vocabulary) % 64)[np.roll(codes, 1)],
            )
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                    "contexts": context_bitmaps.view(np.int64),
                }
            )

    partial_counts_df = sample_df.mapInArrow(
        count_words, "word string, toxic long, clean long, contexts long"
    )
    valid_words_df = partial_counts_df.filter(
        F.length("word").between(1, MAX_TRAINING_WORD_LENGTH)
    )
    return valid_words_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.bit_count(F.bit_or("contexts")).alias("contexts"),
    )


def _initial_margin_fn(
    word_stats_df: DataFrame, support_threshold: float
) -> Callable[[pa.Array], np.ndarray]:
    """Return the initial margin function: support minus the threshold for toxic-skewed seed words, else ``-inf``."""
    seed_table = (
        word_stats_df.filter("leans AND support > 1")
        .orderBy(F.desc("support"), "word")
        .limit(WORDS_PER_ROUND)
        .toArrow()
    )
    seed_words = seed_table["word"].combine_chunks()
    margins = np.append(seed_table["support"].to_numpy() - support_threshold, -np.inf)
    return lambda words: margins[
        pc.index_in(words, seed_words).fill_null(len(seed_words)).to_numpy()
    ]


def _select_top_margin_words(
    sample_df: DataFrame,
    word_stats_df: DataFrame,
    margin_fn: Callable[[pa.Array], np.ndarray],
) -> tuple[WeightedWords, WeightedWords]:
    """Return the highest-margin words of toxic sentences (by descending support) and clean ones (by descending margin)."""

    def select_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_toxic, (
            vocabulary,
            codes,
            lengths,
            sentences_per_text,
        ) in _labelled_sentences(batches):
            word_margins = margin_fn(vocabulary)
            top_codes = codes[_segment_argmax(word_margins[codes], lengths)]
            in_toxic_text = np.repeat(is_toxic, sentences_per_text)
            is_flagged = word_margins[top_codes] > 0
            is_flagged[
                _segment_argmax(
                    word_margins[top_codes], sentences_per_text[sentences_per_text > 0]
                )
            ] = True
            for label, sentence_mask in (
                (True, in_toxic_text & is_flagged),
                (False, ~in_toxic_text),
            ):
                selected = np.unique(
                    top_codes[sentence_mask & np.isfinite(word_margins[top_codes])]
                )
                labels = np.full(len(selected), label)
                yield pa.record_batch(
                    {
                        "word": vocabulary.take(selected),
                        "leans": labels,
                        "margin": word_margins[selected],
                    }
                )

    selected_df = sample_df.mapInArrow(
        select_words, "word string, leans boolean, margin double"
    ).dropDuplicates(["word", "leans"])
    with Workspace(sample_df.sparkSession, "worst-words") as workspace:
        matched_df = workspace.stage(selected_df.join(word_stats_df, ["word", "leans"]))
        toxic_df = matched_df.filter("leans").orderBy(F.desc("support"), "word")
        clean_df = matched_df.filter("NOT leans").orderBy(
            F.desc(F.round("margin", 6)), "word"
        )
        return _collect_word_weights(toxic_df, WORDS_PER_ROUND), _collect_word_weights(
            clean_df, WORDS_PER_ROUND
        )


def _find_similar_words(
    word_stats_df: DataFrame, toxic_words: WeightedWords
) -> WeightedWords:
    common_words = _collect_word_weights(
        word_stats_df.filter("NOT leans").orderBy(F.desc("clean"), "word"),
        NUM_COMMON_WORDS,
    )
    candidates = list(common_words)
    similarity = LandmarkIndex(pa.array(list(toxic_words))).expansion(
        pa.array(candidates, pa.string()), np.ones(len(toxic_words))
    )
    indices = [
        *np.argsort(-similarity, kind="stable")[: WORDS_PER_ROUND // 2],
        *range(len(candidates))[: WORDS_PER_ROUND // 2],
    ]
    return {candidates[i]: common_words[candidates[i]] for i in indices}


def _collect_word_weights(sorted_words_df: DataFrame, limit: int) -> WeightedWords:
    return dict(
        sorted_words_df.select("word", F.sqrt("support")).limit(limit).collect()
    )


def _segment_argmax(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each consecutive, non-empty segment."""
    starts = segment_starts(lengths)
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), lengths)
    )
    return max_indices[np.searchsorted(max_indices, starts)]
