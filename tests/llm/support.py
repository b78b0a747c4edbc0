"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import sql

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words, some of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(2)


def make_numbered_docs(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n "),
        (904, random_text(904, 60_000)),
        (905, "x" * 200_000),
        (906, random_text(906, 30)),
        (906, random_text(906, 30)),
        (907, random_text(907, 30)),
        (907, random_text(908, 30)),
        (None, random_text(909, 30)),
        (None, None),
        (910, "\ufeffÄÖ ß İ \U0001f600 漢字\u00a0\u2028 a\x00b"),
    ]


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus a dotted name and a map column.

    Each column except the map holds its own name as its value.
    """
    default_names = (
        "row_key",
        "count",
        "row",
        "_key_0",
        "_found_0",
        "_fields_0",
        "_place_0",
        "with.dot",
    )
    literal_columns = {name: F.lit(name) for name in (*default_names, *extra_names)}
    return docs.withColumns(
        literal_columns | {"tags": F.create_map(F.lit(1), F.lit(2))}
    )


def assert_columns_preserved(
    result: DataFrame, input_df: DataFrame, *replaced_columns: str
) -> None:
    assert result.columns[: len(input_df.columns)] == input_df.columns
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    for name in set(input_df.columns) - {
        "doc_id",
        "text",
        "source",
        "tags",
        *replaced_columns,
    }:
        assert row[name] == name
    assert row["tags"] == {1: 2}


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    ]


def to_sorted_tuples(rows: Any) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(sql.statement(name)).to_arrow_table()
