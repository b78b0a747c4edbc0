from __future__ import annotations

from random import Random

import pytest

from paysieve.operators.components import connected_components
from paysieve.operators.lookup import find_hot_key_hashes, join_lookup
from tests.support import assert_same_rows, largest_partition_share, physical_plan


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'k1' WHEN 1 THEN concat('k', id % 5000) END AS key"
    )
    return spark.range(60_000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(4000).selectExpr("concat('k', id) AS key", "id * 2 AS value")


def test_small_lookup_uses_broadcast_join(facts, lookup):
    assert "BroadcastHashJoin" in physical_plan(join_lookup(facts, lookup, "key"))


@pytest.mark.usefixtures("without_broadcasts", "wide_shuffles")
def test_large_lookup_uses_shuffle_join_and_salts_hot_and_null_keys(facts, lookup):
    joined = join_lookup(facts, lookup, "key")
    assert "Broadcast" not in physical_plan(joined)
    assert largest_partition_share(joined) < 0.1
    assert_same_rows(joined, facts.join(lookup, "key", "left"))


@pytest.mark.usefixtures("without_broadcasts", "wide_shuffles")
def test_key_is_hot_only_above_average_partition_size(spark, lookup):
    uniform_df = spark.range(500_000).selectExpr("concat('k', id % 1000) AS key", "id")
    assert find_hot_key_hashes(uniform_df, "key") == []
    skewed_df = (
        uniform_df.selectExpr("IF(id % 10 = 0, 'k0', key) AS key")
        .limit(100_000)
        .repartition(8)
    )
    assert len(find_hot_key_hashes(skewed_df, "key")) == 1
    assert largest_partition_share(join_lookup(skewed_df, lookup, "key")) < 0.08


def reference_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def make_graphs():
    rng = Random(3)
    shuffled = rng.sample(range(300), 300)
    return {
        "long chain": list(zip(shuffled, shuffled[1:])),
        "hub with the largest name": [(999, leaf) for leaf in range(200)],
        "sparse with loops and repeats": [
            (rng.randrange(400), rng.randrange(400)) for _ in range(220)
        ]
        * 2,
        "only loops": [(1, 1), (2, 2)],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_match_reference(spark, shape):
    edges = [(f"{src:03d}", f"{dst:03d}") for src, dst in make_graphs()[shape]]
    roots = connected_components(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    ).collect()
    assert sorted(roots) == sorted(reference_components(edges).items())
