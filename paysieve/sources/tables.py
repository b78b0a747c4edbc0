"""Read input tables with their declared schemas as batch DataFrames, streams or temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.schemas import TABLES
from paysieve.sources import files

MAX_BYTES_PER_TRIGGER = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named tables as temporary views, defaulting to all known tables present in ``data_dir``."""
    for name in names or [
        name for name in TABLES if files.exists(spark, table_path(data_dir, name))
    ]:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_trigger: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of bounded size.

    With ``whole_backlog`` and no ``files_per_trigger``, each micro-batch includes all pending files, for jobs that
    must sort rows across them.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, so read a single file through a glob that matches only that file.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if files.is_file(spark, path) else path
    )
