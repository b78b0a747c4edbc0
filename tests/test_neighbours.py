"""Tests for nearest-neighbour search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.operators import neighbours
from paysieve.operators.boxtree import KnnSearch
from paysieve.operators.neighbours import APPROXIMATE, nearest_neighbours
from paysieve.plans import features
from paysieve.schemas import FEATURES
from tests.support import pairwise_distances, to_pandas, expected_result


def make_point_clouds():
    rng = np.random.default_rng(5)
    blobs = rng.normal(size=(1500, 6)) + 8 * rng.integers(0, 2, size=(1500, 6))
    return {
        "blobs and a far outlier": np.vstack([blobs, np.full((1, 6), 1e4)]),
        "a third are copies": np.vstack([blobs, np.tile(blobs[0], (900, 1))]),
        "lattice full of ties": rng.integers(0, 4, size=(1500, 5)).astype(float),
        "tiny gaps far out": 1e3 * rng.integers(0, 2, (900, 3))
        + 1e-7 * rng.integers(0, 90, (900, 3)),
        "all equal": np.ones((700, 2)),
        "fewer than six": blobs[:3],
        "one point": blobs[:1],
    }


def points_to_df(spark, points):
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "id string, features array<double>")


def check_distances_by_rank(actual, id_col, ids, points):
    """Validate neighbour ranks and distances; return the reported and exact k-NN distances, one row per point."""
    distance_matrix = pairwise_distances(points)
    k = min(5, len(points) - 1)
    index_by_id = {point_id: i for i, point_id in enumerate(ids)}
    actual = actual.assign(
        own=actual[id_col].map(index_by_id), other=actual.neighbour_id.map(index_by_id)
    )
    actual = actual.astype({"own": int, "other": int}).sort_values(
        ["own", "neighbour_rank"]
    )
    assert actual.neighbour_rank.tolist() == list(range(1, k + 1)) * len(points)
    assert not actual.duplicated(["own", "other"]).any()
    np.testing.assert_allclose(
        actual.distance, distance_matrix[actual.own, actual.other], rtol=1e-7
    )
    return (
        actual.distance.to_numpy().reshape(len(points), k),
        np.sort(distance_matrix, axis=1)[:, :k],
    )


@pytest.mark.parametrize("shape", make_point_clouds())
def test_exact_search_matches_brute_force(spark, shape):
    points = make_point_clouds()[shape]
    actual = to_pandas(nearest_neighbours(points_to_df(spark, points), "id", 5))
    np.testing.assert_allclose(
        *check_distances_by_rank(actual, "id", map(str, range(len(points))), points),
        rtol=1e-12,
    )


def test_search_stays_exact_when_cells_and_queries_exceed_shard_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_SHARD_POINTS", 100)
    points = make_point_clouds()["a third are copies"]
    actual = to_pandas(nearest_neighbours(points_to_df(spark, points), "id", 5))
    np.testing.assert_allclose(
        *check_distances_by_rank(actual, "id", map(str, range(len(points))), points),
        rtol=1e-12,
    )


@pytest.mark.parametrize("shape", make_point_clouds())
def test_local_knn_search_matches_brute_force(shape):
    points = make_point_clouds()[shape]
    search = KnnSearch(points, points, 6, np.full(len(points), np.inf))
    k = min(5, len(points) - 1)
    np.testing.assert_allclose(
        np.sqrt(search.squared[:, 1 : k + 1]),
        np.sort(pairwise_distances(points))[:, :k],
        rtol=1e-12,
    )


def test_approx_search_is_within_error_bound_and_independent_of_partitioning(spark):
    points = make_point_clouds()["blobs and a far outlier"]
    df = points_to_df(spark, points)
    actual = nearest_neighbours(df, "id", 5, APPROXIMATE)
    distances, exact_distances = check_distances_by_rank(
        to_pandas(actual), "id", map(str, range(len(points))), points
    )
    assert (distances <= exact_distances / APPROXIMATE).all()
    assert set(actual.collect()) == set(
        nearest_neighbours(df.repartition(3), "id", 5, APPROXIMATE).collect()
    )


@pytest.mark.parametrize(
    ("query", "recall"),
    [(features.minority_neighbours, 1.0), (features.approx_minority_neighbours, 0.9)],
)
def test_minority_neighbours_meet_recall_target(spark, small_dir, query, recall):
    fraud_pdf = (
        expected_result(small_dir, "standard_scale").to_pandas().query("is_fraud == 1")
    )
    actual = to_pandas(query(spark, small_dir))
    points = fraud_pdf[list(FEATURES)].to_numpy()
    distances, exact_distances = check_distances_by_rank(
        actual, "transaction_id", fraud_pdf.transaction_id, points
    )
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() >= recall
