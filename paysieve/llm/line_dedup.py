"""Remove boilerplate by deduplicating long lines across documents, using only built-in Spark functions.

Lines are shuffled as fixed-size hashes. Document frequencies use partial aggregation and are joined back with a
salted join, so a line that appears in every document does not cause skew. The full texts are shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import (
    WHITESPACE,
    ascii_lower,
    fingerprint,
    let,
    row_key,
    valid_utf8_text,
    join_document_results,
)
from paysieve.operators.lookup import salted_join
from paysieve.session import Workspace, stage_table


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A
    line of at least ``min_length`` code points that appears in at least ``min_documents`` distinct ids is removed
    from every document except the one with the largest id. Other lines keep their content and order.

    A null or empty text counts as one empty line and is returned as an empty string, as is a text whose lines are
    all removed. Rows with the same id count as one document, but each is rewritten and returned. Rows with a null
    id are not counted and have all repeated lines removed. Texts are never truncated, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """
    with Workspace(docs.sparkSession, "lines") as workspace:
        lines = workspace.stage(_hash_lines(docs, min_length))
        repeated_lines = (
            lines.groupBy("line_hash")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
            )
            .filter(F.col("documents") >= min_documents)
        )
        dropped_lines = salted_join(lines, repeated_lines, "line_hash").filter(
            ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
        dropped_by_row = stage_table(
            dropped_lines.groupBy("row_key").agg(
                F.collect_set("position").alias("dropped")
            ),
            "dropped",
        )
    return join_document_results(
        docs, dropped_by_row, lambda result: _rebuild_text_columns(result["dropped"])
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", row_key().alias("row_key"), valid_utf8_text().alias("text")
    )
    lines = keyed_docs.select(
        "doc_id",
        "row_key",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    long_lines = lines.filter(F.length(stripped) >= min_length)
    return long_lines.select(
        "doc_id",
        "row_key",
        "position",
        fingerprint(ascii_lower(stripped)).alias("line_hash"),
    )


def _rebuild_text_columns(dropped_positions: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    all_lines = F.split(valid_utf8_text(), "\n")
    return {
        "text": F.when(dropped_positions.isNull(), valid_utf8_text()).otherwise(
            let(all_lines, join_remaining_lines)
        ),
        "n_lines": F.array_size(all_lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_positions)).cast("long"),
    }
