from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paysieve.llm import jaccard_join, queries
from paysieve.llm.chosen_path import SKETCH_SIZE, BucketSearcher, SearchConfig
from paysieve.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_clusters,
    find_similar_pairs,
)
from paysieve.llm.shingles import minhash_signatures, shingle_sets
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    to_sorted_tuples,
    make_numbered_docs,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import simulate_executor_loss


def shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force_links(texts):
    sets = list(map(shingles, texts))
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def brute_force_classes(rows):
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b, _ in brute_force_links([text for _, text in rows]):
        degrees.update((a, b))
        for i in (merged := clusters[a] | clusters[b]):
            clusters[i] = merged
    text_counts = Counter(text or "" for _, text in rows)
    cluster_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, cluster_ids[i], degrees[i], text_counts[text or ""] - 1)
        for i, (doc_id, text) in enumerate(rows)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def test_shingles_are_distinct_word_5grams():
    texts = ["A b\tc d e f", "a b c d e", "a b", "", "x " * 50, "b a", "É b", "é b"]
    sets = [set(hashes) for hashes in shingle_sets(pa.array(texts), 5).to_pylist()]
    for (set_a, text_a), (set_b, text_b) in combinations(zip(sets, texts), 2):
        assert (len(set_a), len(set_a & set_b)) == (
            len(shingles(text_a)),
            len(shingles(text_a) & shingles(text_b)),
        )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    words = random_text(0, 904).split()
    signatures = minhash_signatures(
        shingle_sets(pa.array([" ".join(words[:804]), " ".join(words[100:])]), 5),
        20_000,
        0,
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(7 / 9, abs=0.01)


def test_single_run_meets_expected_recall_at_threshold():
    config = SearchConfig(small_bucket=2)
    rng = np.random.default_rng(0)
    searcher, hits = BucketSearcher(config), []
    for path in range(150):
        sketches = rng.integers(3, size=(60, SKETCH_SIZE), dtype=np.uint8)
        sketches[1] = np.where(
            rng.random(SKETCH_SIZE) < config.threshold, sketches[0], 9
        )
        hits.append(searcher.close_pairs(sketches, path)[1, 0])
    assert 0.55 < np.mean(hits) < 1
    assert (
        SearchConfig(recall=0.9).runs < config.runs
        and (1 - 0.625) ** config.runs < 1 - config.recall
    )


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir):
    rows = queries.read(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    result = queries.near_duplicates(spark, tiny_dir)
    simulate_executor_loss(spark)
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force_classes(rows))


def test_splitting_large_groups_across_tasks_preserves_all_pairs(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(jaccard_join, "SIDE_WEIGHT", 20_000)
    monkeypatch.setattr(jaccard_join, "PARTNERS_PER_ROW", 25)
    shared_prefix = random_text(1, 40)
    source_words = random_text(2, 400).split()
    texts = [
        apply_random_edits(random_text(0, 150), seed, 1 + seed % 3)
        for seed in range(80)
    ]
    texts += [f"{shared_prefix} {random_text(100 + seed, 30)}" for seed in range(50)]
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 100, 8)
    ] + [random_text(3, 20)] * 70
    rows = [*enumerate(texts), *edge_case_rows()]
    result = near_duplicate_clusters(
        documents(spark, rows), search=SearchConfig(small_bucket=8, task_bucket=40)
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(brute_force_classes(rows))


def test_includes_pairs_at_threshold_and_excludes_pairs_just_below(spark):
    originals = [random_text(seed, 104).split() for seed in range(150)]
    texts = [
        " ".join(part)
        for words in originals
        for part in (words, words[:84], words[21:])
    ]
    expected = brute_force_links(texts)
    assert {similarity for *_, similarity in expected} == {0.8} and len(expected) == 150
    assert to_sorted_tuples(
        find_similar_pairs(make_numbered_docs(spark, texts))
    ) == to_sorted_tuples(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, random_text(0, 200)),
        (3, apply_random_edits(random_text(0, 200), 1, 1)),
        (None, random_text(0, 200)),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "class_id", "set_id", "keeper", "weight", "_repeats_0"
    )
    deduplicated = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 901, 904, 905, 906, 907, 907, None, 910]
    )
    assert_columns_preserved(deduplicated, docs)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_clusters(documents(spark, [])).collect() == []
