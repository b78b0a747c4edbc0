"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and a chain of n nodes converges in about log n steps rather than n. Each step consists of a per-node minimum,
which benefits from partial aggregation, and a lookup join, which salts high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from paysieve.operators.lookup import join_lookup, estimate_row_bytes
from paysieve.session import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in the component."""
    canonical_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    canonical_edges = materialize(canonical_edges.filter("high != low").distinct())
    while (stats := _compute_edge_stats(canonical_edges)).unsettled:
        # Neither step adds edges or nodes, so this is an upper bound on the size of every table in both steps.
        max_bytes = stats.links * 2 * stats.widest
        canonical_edges = _small_star(
            _large_star(canonical_edges, max_bytes), max_bytes
        )
    return canonical_edges.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def _compute_edge_stats(edges: DataFrame) -> Row:
    """Return the number of nodes not yet converged to a star, the edge count and the largest row size in bytes."""
    endpoints = edges.select(
        estimate_row_bytes(edges).alias("width"),
        F.expr(
            "inline(array(struct(high AS node, 1 AS downward), struct(low AS node, 0 AS downward)))"
        ),
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"),
        F.count("*").alias("degree"),
        F.max("width").alias("width"),
    )
    return node_stats.selectExpr(
        "count_if(downward > 0 AND degree > 1) AS unsettled",
        "sum(downward) AS links",
        "max(width) AS widest",
    ).first()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), "low", lookup_bytes)
    return materialize(
        joined.select("high", F.coalesce("smallest", "low").alias("low"))
    )


def _small_star(edges: DataFrame, lookup_bytes: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), "high", lookup_bytes)
    return materialize(
        joined.selectExpr(
            "IF(low = smallest, high, low) AS high", "smallest AS low"
        ).distinct()
    )
