from __future__ import annotations

import math

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.quantised_search import (
    QuantisedVectors,
    nearest_neighbours,
    prune_candidates,
)
from paysieve.llm.threshold_search import MAX_SCORE, SortedLists, exact_top_k
from paysieve.llm.vector_tiles import VectorBlock
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def inner_product(left, right):
    unclamped = sum(
        math.floor(256 * a) * math.floor(256 * b) for a, b in zip(left, right)
    )
    return max(-MAX_SCORE, min(MAX_SCORE, unclamped))


def cosine(left, right):
    return float(np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)))


def brute_force_search(rows, similarity):
    results = []
    for query_id, query in rows:
        scored = [
            (-similarity(query, candidate), id)
            for id, candidate in rows
            if id != query_id and len(candidate) == len(query)
        ]
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(sorted(scored)[:5], 1)
        ]
    return results


@pytest.mark.parametrize("name", ["top_inner_products", "nearest_by_cosine"])
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_reference_sql(
        name, embeddings=queries.read(spark, small_dir, "embeddings")
    )
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("search", "measure"), [(exact_top_k, inner_product), (nearest_neighbours, cosine)]
)
def test_multi_tile_search_matches_brute_force_on_edge_cases(spark, search, measure):
    valid_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(120, 6)).tolist())
    )
    valid_rows += [(200 + i, valid_rows[0][1]) for i in range(60)]
    valid_rows += [(300, [1.0, 2.0]), (301, [2.0, -1.0]), (302, [5.0])]
    valid_rows += [(303, [1e9] * 6), (304, [3e9, 1e9, 0.0, 0.0, 0.0, 7.0])]
    zero_rows = [(400, [0.0] * 6)]
    invalid_rows = [(401, None), (402, []), (None, [1.0] * 6)]
    invalid_rows += [
        (403 + i, [value] + [1.0] * 5)
        for i, value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    duplicate_id_rows = [valid_rows[3], (4, [99.0] * 6)]
    df = with_conflicting_columns(
        vectors(spark, valid_rows + zero_rows + invalid_rows + duplicate_id_rows),
        "score",
        "rank",
        "length",
    )

    actual = sorted(search(df, df, block_rows=50).collect())
    expected = brute_force_search(
        valid_rows + zero_rows if search is exact_top_k else valid_rows, measure
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12, rel=0
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_returns_no_rows_without_queries_or_candidates(spark, search):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(0, [1.0])])
    for query_df, candidate_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search(query_df, candidate_df).collect() == []


def test_threshold_algorithm_terminates_early_with_exact_results():
    points = np.floor(256 * np.random.default_rng(1).normal(size=(5000, 3)))
    indices, scores, depths = SortedLists(VectorBlock(np.arange(5000), points)).top(
        VectorBlock(-np.arange(1, 41), points[:40]), 5
    )
    products = points[:40] @ points.T
    assert (indices == np.argsort(-products, axis=1, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(products, indices, axis=1)).all()
    assert depths.max() < 500


def test_quantisation_error_bounds_hold_and_prune_most_candidates():
    points = np.random.default_rng(2).standard_t(3, size=(2000, 64))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors = QuantisedVectors.of(points[:50])
    candidate_vectors = QuantisedVectors.of(points)
    lower, upper = query_vectors.cosine_bounds(candidate_vectors)
    assert query_vectors.codes.dtype == np.int8
    assert (
        (lower <= unit_vectors[:50] @ unit_vectors.T)
        & (unit_vectors[:50] @ unit_vectors.T <= upper)
    ).all()
    assert (
        prune_candidates(
            query_vectors, candidate_vectors, ~np.eye(50, 2000, dtype=bool), 5
        ).mean()
        < 0.02
    )
