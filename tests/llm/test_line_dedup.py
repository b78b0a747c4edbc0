from __future__ import annotations

from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    assert_columns_preserved,
    run_reference_sql,
    documents,
    make_numbered_docs,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

FOOTER = "Subscribe to our newsletter for more of the same"


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result = queries.deduplicated_lines(spark, small_dir)
    assert_same_rows(
        result,
        run_reference_sql(
            "deduplicated_lines", documents=queries.read(spark, small_dir, "documents")
        ),
    )
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_duplicate_line_is_kept_only_in_last_document(spark):
    texts = [
        f"a\n{FOOTER}\nb",
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\n\n{FOOTER}\n",
        f"c\n{FOOTER}",
    ]
    texts.append(f"{FOOTER}\n{FOOTER}")
    result = (
        drop_repeated_lines(make_numbered_docs(spark, texts))
        .orderBy("doc_id")
        .select("text", "n_lines", "n_dropped")
    )
    assert result.collect() == [
        ("a\nb", 3, 1),
        ("", 1, 1),
        ("\n", 4, 2),
        ("c", 2, 1),
        (texts[4], 2, 0),
    ]


def test_edge_cases_and_boundary_length_lines_match_reference_sql(spark):
    boundary_lines = ["é" * 39, "ü" * 40, " " * 9 + "s" * 39]
    rows = [
        (i, "\n".join([*boundary_lines, "Äa"[i % 2] * 45, "äA"[i % 2] * 45]))
        for i in range(6)
    ]
    rows += [(10 + i % 4, "f" * 50) for i in range(9)] + [
        (None, "f" * 50),
        (None, "ü" * 40),
    ]
    rows += [
        (20, "\n".join(["ü" * 40, "own"] * 20_000)),
        (21, "ü" * 40),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_lines", "dropped", "position", "line"
    )
    result = drop_repeated_lines(docs)
    digests = result.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
    assert_same_rows(
        digests,
        run_reference_sql(
            "deduplicated_lines", documents=docs.select("doc_id", "text")
        ),
    )
    assert_columns_preserved(result, docs, "n_lines")


def test_salted_join_deduplicates_line_present_in_every_document(
    spark, without_broadcasts
):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.concat("id", F.lit(f"\n{FOOTER}")).alias("text")
    )
    docs_with_footer = drop_repeated_lines(docs).filter(
        F.col("text") != F.col("doc_id").cast("string")
    )
    assert [row.doc_id for row in docs_with_footer.collect()] == [4999]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
