"""A k-nearest-neighbour self-join that uses spatial partitioning to prune distant pairs.

1. A bounded sample partitions the space into cells, and one aggregation computes each cell's bounding box.
   Oversized cells, such as those with many duplicates of one point, are hash-partitioned into shards.
2. Each point finds its nearest neighbours within its own shard. The farthest of them sets its search radius.
3. Each point probes only the shards whose bounding box is within that radius, and the results are merged.

No candidate within the radius is skipped, so the result is exact. Approximate search shrinks the radius in
step 3: a returned neighbour is at most ``1 / radius_factor`` times as far as the true neighbour of that rank.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix, collect_groups_by_row
from paysieve.functions.vectors import FEATURES_COLUMN, array_from_sql
from paysieve.operators.boxtree import KDTree, KnnSearch
from paysieve.operators.lookup import join_lookup
from paysieve.operators.sampling import SEED, uniform
from paysieve.session import materialize, get_shuffle_partitions

EXACT = 1.0
APPROXIMATE = 0.6

MAX_CELLS = 16_384
MAX_SHARD_POINTS = 500_000
SAMPLES_PER_CELL = 24

_NEIGHBOURS_SCHEMA = "id string, neighbour_ids array<string>, squared array<double>"
_LOCAL_SEARCH_SCHEMA = f"{_NEIGHBOURS_SCHEMA}, {FEATURES_COLUMN} array<double>, reach double, probes array<int>"


def nearest_neighbours(
    df: DataFrame, key: str, k: int, radius_factor: float = EXACT, seed: int = SEED
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, excluding the row itself.

    Returns ``key, neighbour_rank, neighbour_id, distance``. ``df`` must have a unique string ``key`` and the
    features column; pass a table scan or a materialized DataFrame. The result depends only on the rows and the
    seed, not on row order or cluster size.
    """
    spark = df.sparkSession
    points_df = df.select(F.col(key).alias("id"), FEATURES_COLUMN)
    num_points = points_df.count()
    if num_points == 0:
        return _ranked(spark.createDataFrame([], _NEIGHBOURS_SCHEMA), key, k)

    sharded_df, tree, shard_offsets = _assign_shards(points_df, num_points, seed)
    num_partitions = min(
        int(shard_offsets[-1]),
        max(get_shuffle_partitions(spark), num_points // MAX_SHARD_POINTS),
    )

    def repartition_and_group(input_df: DataFrame, *keys: str) -> GroupedData:
        return input_df.repartition(num_partitions, *keys).groupBy(*keys)

    # Search for k + 1 neighbours because every point also matches itself.
    local_search = _make_local_search(tree, shard_offsets, k + 1, radius_factor)
    local_results = materialize(
        repartition_and_group(sharded_df, "shard").applyInArrow(
            local_search, _LOCAL_SEARCH_SCHEMA
        )
    )
    probes_df = local_results.select(
        "id", FEATURES_COLUMN, "reach", F.explode("probes").alias("shard")
    )
    probes_df, candidates_df = _salt_hot_shards(probes_df, sharded_df, num_points)
    cogrouped = repartition_and_group(probes_df, "shard", "wave").cogroup(
        repartition_and_group(candidates_df, "shard", "wave")
    )
    probe_results = cogrouped.applyInArrow(_make_probe_search(k), _NEIGHBOURS_SCHEMA)
    return _ranked(
        local_results.select(*probe_results.columns).unionByName(probe_results), key, k
    )


def _assign_shards(
    points_df: DataFrame, num_points: int, seed: int
) -> tuple[DataFrame, KDTree, np.ndarray]:
    """Return the points with a ``shard`` column, the k-d tree of cells, and the first shard ID of each cell."""
    points_per_cell = max(8 * math.sqrt(num_points), num_points / MAX_CELLS)
    # Sample enough rows to avoid an empty sample, but at most MAX_CELLS * SAMPLES_PER_CELL on average.
    fraction = max(SAMPLES_PER_CELL / points_per_cell, 100 / num_points)
    sample = (
        points_df.filter(uniform("id", seed, "cells") < fraction)
        .toArrow()
        .sort_by("id")
    )
    sample = to_matrix(sample[FEATURES_COLUMN])
    tree = KDTree(sample, SAMPLES_PER_CELL)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(vectors)))

    assigned_df = materialize(
        points_df.withColumn("cell", assign_cell(FEATURES_COLUMN))
    )
    axes = range(sample.shape[1])
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(
            F.count("*").alias("points"),
            array_from_sql(f"min({FEATURES_COLUMN}[{axis}])" for axis in axes).alias(
                "low"
            ),
            array_from_sql(f"max({FEATURES_COLUMN}[{axis}])" for axis in axes).alias(
                "high"
            ),
        )
        .toArrow()
    )
    non_empty_cells = cell_stats["cell"].to_numpy()
    tree.enclose(
        non_empty_cells, to_matrix(cell_stats["low"]), to_matrix(cell_stats["high"])
    )
    shard_counts = np.zeros(tree.nodes, dtype=np.int64)
    shard_counts[non_empty_cells] = np.ceil(
        cell_stats["points"].to_numpy() / min(2 * points_per_cell, MAX_SHARD_POINTS)
    )
    shard_offsets = np.concatenate([[0], np.cumsum(shard_counts)])

    offsets_array = F.from_json(F.lit(str(shard_offsets.tolist())), "array<int>")
    start = F.get(offsets_array, F.col("cell"))
    end = F.get(offsets_array, F.col("cell") + 1)
    shard = start + F.pmod(F.hash("id"), end - start)
    return (
        assigned_df.select("id", FEATURES_COLUMN, shard.alias("shard")),
        tree,
        shard_offsets,
    )


def _salt_hot_shards(
    probes_df: DataFrame, candidates_df: DataFrame, num_points: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``wave`` to both sides so that a hot shard's probes are split into groups of bounded size."""
    if num_points <= MAX_SHARD_POINTS:
        return probes_df.withColumn("wave", F.lit(0)), candidates_df.withColumn(
            "wave", F.lit(0)
        )
    salt_counts = materialize(
        probes_df.groupBy("shard").agg(
            F.ceil(F.count("*") / MAX_SHARD_POINTS).alias("waves")
        )
    )
    probed_candidates = join_lookup(candidates_df, salt_counts, "shard").filter(
        "waves IS NOT NULL"
    )
    return (
        join_lookup(probes_df, salt_counts, "shard").selectExpr(
            *probes_df.columns, "pmod(xxhash64(id), waves) AS wave"
        ),
        probed_candidates.selectExpr(
            *candidates_df.columns, "explode(sequence(0, waves - 1)) AS wave"
        ),
    )


def _make_local_search(
    tree: KDTree, shard_offsets: np.ndarray, k: int, radius_factor: float
) -> Callable[[pa.Table], pa.Table]:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = to_matrix(shard[FEATURES_COLUMN])
        local_shard_id = shard["shard"][0].as_py()
        search = KnnSearch(points, points, k, np.full(len(points), np.inf))
        probes = [
            (shard_id, rows)
            for cell, rows in tree.within(points, search.reach * radius_factor**2)
            for shard_id in range(shard_offsets[cell], shard_offsets[cell + 1])
            if shard_id != local_shard_id
        ]
        return pa.table(
            {
                "id": shard["id"],
                **search.as_columns(shard["id"]),
                FEATURES_COLUMN: shard[FEATURES_COLUMN],
                "reach": search.reach,
                "probes": collect_groups_by_row(probes, len(points)),
            }
        )

    return search_shard


def _make_probe_search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = to_matrix(shard[FEATURES_COLUMN])
        queries = to_matrix(probes[FEATURES_COLUMN]) if len(probes) else points[:0]
        search = KnnSearch(queries, points, k, probes["reach"].to_numpy())
        return pa.table({"id": probes["id"], **search.as_columns(shard["id"])}).filter(
            search.rows[:, 0] >= 0
        )

    return search_shard


def _ranked(neighbours_df: DataFrame, key: str, k: int) -> DataFrame:
    pairs = neighbours_df.select(
        "id", F.inline(F.arrays_zip("neighbour_ids", "squared"))
    ).toDF(key, "neighbour_id", "squared")
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy("squared", "neighbour_id")
    )
    return (
        pairs.filter(F.col("neighbour_id") != F.col(key))
        .select(
            key,
            rank.alias("neighbour_rank"),
            "neighbour_id",
            F.sqrt("squared").alias("distance"),
        )
        .filter(F.col("neighbour_rank") <= k)
    )
