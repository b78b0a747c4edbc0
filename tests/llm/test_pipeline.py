"""End-to-end tests for the corpus pipeline. The insults are synthetic test data."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from paysieve.session import stage_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter for more of the same"


def write_data_dir(spark, data_dir, docs, labels):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_every_stage_takes_effect_and_preserves_columns(spark, tmp_path):
    texts = {
        i: f"{random_text(i, 40)} nincompoop {random_text(-i, 20)}" for i in range(40)
    }
    texts |= {i: f"{random_text(i, 60)}\n{FOOTER}" for i in range(40, 200)}
    texts |= {
        200: texts[50],
        201: f"{random_text(51, 60)} indeed",
        202: f"{random_text(202, 60)}\n{FOOTER}",
    }
    rows = [(doc_id, text, "ab"[doc_id % 8 == 0]) for doc_id, text in texts.items()]
    rows += [(doc_id, text and text[:3000], None) for doc_id, text in edge_case_rows()]
    base_docs = documents(spark, rows, ", source string")
    docs = with_conflicting_columns(
        base_docs, "toxicity", "n_lines", "shard", "others"
    ).withColumn("n_chars", F.lit(0))
    data_dir = write_data_dir(
        spark, tmp_path, docs, [(doc_id, int(doc_id < 40)) for doc_id in range(10, 200)]
    )

    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(stage_table(stage(spark, outputs[-1], data_dir), name))
    for output in outputs[1:-1]:
        assert output.dtypes == docs.dtypes
        assert_columns_preserved(output.drop("n_chars"), docs.drop("n_chars"))
    non_toxic, line_deduped, doc_deduped, mixed, encoded = (
        output.collect() for output in outputs[1:]
    )

    def count_ids(stage_rows):
        return Counter(row[0] for row in stage_rows)

    assert count_ids(rows) - count_ids(non_toxic) == Counter(range(40))
    assert count_ids(line_deduped) == count_ids(non_toxic) and [
        row.doc_id for row in line_deduped if FOOTER in row.text
    ] == [202]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter(
        [200, 201, 902, 903, 906, None]
    )
    assert (
        set(count_ids(mixed)) < set(count_ids(doc_deduped))
        and max(count_ids(mixed)[doc_id] for doc_id in texts) == 3
    )
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_data_dir(
        spark, tmp_path, documents(spark, [], ", source string"), []
    )
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.collect() == []
