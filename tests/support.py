"""Helpers for building small test tables and comparing results with independent reference implementations."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve.plans import catalog, sql
from paysieve.schemas import TABLES
from paysieve.session import scratch_root
from paysieve.sources import files


def make_payment(number: int, **changes: Any) -> dict[str, Any]:
    """Return a synthetic non-fraudulent payment, with ``changes`` overriding the defaults."""
    return {
        "transaction_id": f"TXN{number:010d}",
        "txn_ts": datetime(2025, 1, 15, 12),
        "sender_upi": "asha@bankone",
        "receiver_upi": "shop@banktwo",
        "amount": 100.0,
        "bank": "One",
        "category": "Food",
        "hour_of_day": 12,
        "is_weekend": 0,
        "new_device": 0,
        "location_mismatch": 0,
        "velocity_1hr": 1,
        "prior_fraud_flag": 0,
        "failure_count_24hr": 0,
        "is_fraud": 0,
    } | changes


def make_arrow_table(name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def make_df(
    spark: SparkSession, name: str, rows: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **rows: Sequence[Mapping[str, Any]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def expected_result(data_dir: str, name: str) -> pa.Table:
    """Run the library's reference SQL for the named query in DuckDB."""
    return run_sql(data_dir, sql.statement(name))


class QueryResults:
    """Runs catalog queries concurrently, which saves minutes. A query's error is raised when its result is accessed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, names: Sequence[str]
    ) -> None:
        self.data_dir = data_dir
        queries = catalog.queries()
        scratch_root(spark)
        with ThreadPoolExecutor(max_workers=4) as pool:
            self._results = {
                name: pool.submit(
                    lambda query: query(spark, data_dir).toArrow(), queries[name]
                )
                for name in names
            }

    def __getitem__(self, name: str) -> pa.Table:
        return self._results[name].result()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def column(rows: DataFrame, name: str, order_by: str | None = None) -> list:
    return [
        row[name] for row in (rows.orderBy(order_by) if order_by else rows).collect()
    ]


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive example with every negative one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array(
        [np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def largest_partition_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    sizes = rows.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table: str, number: int | None = None) -> Iterator[None]:
    """Crash any job after it has written data to a path ending in ``table``, but before it commits."""
    publish_json = files.publish_json
    commit_path_fragment = f"{table}/_commits/" + (f"{number:010d}" if number else "")

    def publish_or_crash(
        spark: SparkSession, path: str, document: Any, replace: bool = False
    ) -> None:
        if commit_path_fragment in path:
            raise SimulatedCrash(path)
        publish_json(spark, path, document, replace)

    with mock.patch.object(files, "publish_json", publish_or_crash):
        yield


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_generated_method(rows: DataFrame) -> int:
    """Return the bytecode size of the largest method that whole-stage codegen produces for the plan."""
    with settings(
        rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ), redirect_stdout(io.StringIO()) as output:
        rows.select("*").explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", output.getvalue())))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
