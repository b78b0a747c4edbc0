"""Resolve command-line input sources to DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import stage_table
from paysieve.sources import files
from paysieve.sources.payment_csv import read_delivered_files
from paysieve.sources.payment_dataset import read_dataset
from paysieve.sources.request_json import read_documents
from paysieve.sources.score_json import SUMMARY_FILE, read_scores
from paysieve.sources.store import CommitLog, open_table

_FILE_READERS = {
    "csv": read_dataset,
    "lines": read_delivered_files,
    "json": read_documents,
    "scores": read_scores,
}


def read_input(spark: SparkSession, source: str) -> DataFrame:
    """Read the input identified by a source string.

    * ``PATH``: Parquet files, or a table or scoring run written by one of this library's jobs
    * ``table:NAME``: a table or view in the catalog
    * ``csv:PATH``: the CSV dataset
    * ``lines:PATH``: delivered CSV files, with one row per line
    * ``json:PATH``: request files, with one row per document
    * ``scores:PATH``: scoring results in JSON Lines or JSON documents, as a predictions table

    The path of a versioned export resolves to its latest version.
    """
    scheme, _, path = source.partition(":")
    if scheme == "table":
        return spark.table(path)
    if scheme not in _FILE_READERS:
        path = source
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}.")
    commit_log = CommitLog(spark, path)
    latest_path = commit_log.latest().path if commit_log.exists() else path
    if scheme in _FILE_READERS:
        return _FILE_READERS[scheme](spark, latest_path)
    if files.is_file(spark, f"{latest_path}/{SUMMARY_FILE}"):
        return read_scores(spark, latest_path)
    return (
        open_table(spark, path).read()
        if commit_log.exists()
        else spark.read.parquet(path)
    )


def read_staged_input(spark: SparkSession, source: str) -> DataFrame:
    """Call :func:`read_input` and stage a CSV dataset as Parquet, so that repeated scans do not parse it again."""
    df = read_input(spark, source)
    return stage_table(df, "dataset") if source.startswith("csv:") else df
