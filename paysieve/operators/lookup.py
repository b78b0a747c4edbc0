"""Many-to-one joins that choose a broadcast or salted strategy from the measured size of the lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import has_hash_in
from paysieve.operators.frames import salt_column
from paysieve.session import byte_size, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
# A key's frequency cannot be estimated reliably from fewer sampled rows than this.
MIN_HOT_SAMPLES = 10
MAX_SALTS = 1024
FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of each row of string, numeric and numeric array columns."""
    size_exprs = [str(FIELD_BYTES * (len(df.columns) + 1))]
    for name, dtype in df.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"coalesce(array_size(`{name}`), 0) * {FIELD_BYTES}")
    return F.expr(" + ".join(size_exprs))


def measure_table_bytes(df: DataFrame) -> int:
    """Return the estimated size of ``df`` in bytes, using one scan."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is within the session's broadcast join threshold."""
    return size_bytes <= byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, lookup_bytes: int | None = None
) -> DataFrame:
    """Left-join ``lookup_df`` using a broadcast join if it is within the threshold, or a salted join otherwise.

    ``lookup_df`` must be unique on ``key``. ``lookup_bytes`` is a known upper bound on its size; if omitted,
    the size is measured.
    """
    if fits_broadcast(
        fact_df.sparkSession,
        measure_table_bytes(lookup_df) if lookup_bytes is None else lookup_bytes,
    ):
        return fact_df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(fact_df, lookup_df, key, "left")


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which must be unique on ``key``, to ``fact_df``, salting hot keys to handle skew.

    Rows with a hot key, including null, are salted, and their lookup row is replicated once per salt. Filters
    cannot be pushed down past the salt, so apply them to ``fact_df`` first. The keys of ``fact_df`` are read
    twice, so pass a table scan or a materialized DataFrame.
    """
    hot_key_hashes = find_hot_key_hashes(fact_df, key)
    if not hot_key_hashes:
        return fact_df.join(lookup_df, key, how)
    num_salts = min(MAX_SALTS, 4 * get_shuffle_partitions(fact_df.sparkSession))
    is_hot = has_hash_in(key, hot_key_hashes)
    salted_df = fact_df.withColumn(
        "_salt", F.when(is_hot, salt_column(num_salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def find_hot_key_hashes(fact_df: DataFrame, key: str) -> list[int]:
    """Return the ``xxhash64`` of each key estimated, from a sample, to fill more than half a shuffle partition.

    The number of hot keys is therefore less than twice the number of shuffle partitions.
    """
    max_hot_keys = 2 * get_shuffle_partitions(fact_df.sparkSession)
    sample_df = fact_df.select(F.xxhash64(key).alias("key_hash")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    # The rollup's grand total has the largest count and is the only row with a null hash.
    counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"), "key_hash")
        .limit(max_hot_keys + 1)
        .collect()
    )
    total = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count >= MIN_HOT_SAMPLES and count * max_hot_keys > total
    ]
