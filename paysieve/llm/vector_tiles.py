"""Blocked all-pairs search of query vectors against candidates, one tile (a pair of bounded blocks) at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_matrix
from paysieve.session import stage_table

BLOCK_ROWS = 8192
# Number of queries scored per batch. Together with the block size, this bounds the size of each score matrix.
QUERIES_PER_BATCH = 256

HITS_SCHEMA_TEMPLATE = "query_id long, vec_id long, score {}"


class VectorBlock(NamedTuple):
    """Vectors of the same dimension, stored as the rows of a float64 matrix in ascending id order."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        """Build a block from an Arrow table with ``vec_id`` and ``embedding`` columns."""
        table = table.sort_by("vec_id")
        return cls(
            table["vec_id"].to_numpy(), to_matrix(table["embedding"]).astype(np.float64)
        )

    def strips(self) -> Iterator[VectorBlock]:
        """Yield the block in batches of at most :data:`QUERIES_PER_BATCH` rows."""
        for start in range(0, len(self.ids), QUERIES_PER_BATCH):
            yield VectorBlock(
                self.ids[start : start + QUERIES_PER_BATCH],
                self.vectors[start : start + QUERIES_PER_BATCH],
            )


SearchFn = Callable[[VectorBlock, VectorBlock], Iterator[tuple[int, int, float]]]


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with a non-null id and a non-empty vector of finite components."""
    all_finite = F.forall(
        "embedding",
        lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False)),
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & (F.array_size("embedding") > 0) & all_finite
    )
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: SearchFn,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run ``search_fn`` on every pair of query and candidate blocks and return ``query_id, vec_id, score``.

    Rows are assigned to blocks by a hash of the id, so duplicate vectors do not cause skew. Only vectors of the
    same dimension are compared. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    deduped_dfs = [
        stage_table(
            df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors"
        )
        for df in (queries, candidates)
    ]
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in deduped_dfs
    )

    def assign_tiles(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        blocked_df = df.withColumns(
            {
                block_col: F.pmod(F.hash("vec_id"), F.lit(num_blocks)),
                "length": F.array_size("embedding"),
            }
        )
        return blocked_df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )

    arrow_score_type = {"long": pa.int64(), "double": pa.float64()}[score_type]
    hit_type = pa.struct(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = (
            list(
                search_fn(VectorBlock.of(query_table), VectorBlock.of(candidate_table))
            )
            if len(query_table) and len(candidate_table)
            else []
        )
        return pa.Table.from_struct_array(pa.array(hits, hit_type))

    tile_keys = ("length", "query_block", "candidate_block")
    left = assign_tiles(
        deduped_dfs[0],
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).groupBy(*tile_keys)
    right = assign_tiles(
        deduped_dfs[1],
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).groupBy(*tile_keys)
    return left.cogroup(right).applyInArrow(
        search_tile, HITS_SCHEMA_TEMPLATE.format(score_type)
    )
