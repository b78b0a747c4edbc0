"""DataFrame helpers for controlling query plans and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each generator compiles to one JVM method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
COLUMNS_PER_GENERATOR = 6


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a column's full expression into every filter that references it, but does not
    inline the output of a generator.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    for start in range(0, len(aliased_cols), COLUMNS_PER_GENERATOR):
        df = df.select(
            "*",
            F.inline(
                F.array(F.struct(*aliased_cols[start : start + COLUMNS_PER_GENERATOR]))
            ),
        )
    return df


def salt_column(num_salts: int, *columns: str) -> Column:
    """Return a salt in ``[0, num_salts)`` that spreads a hot key's rows by hashing ``columns`` and the partition ID.

    The partition ID spreads even exact duplicates and, unlike a random number, is stable across task retries.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *columns), F.lit(num_salts))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name; all must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
