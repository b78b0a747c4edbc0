"""From raw documents to token ids: drop toxic texts, boilerplate and near copies, mix the sources, tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory and ``docs`` is the output of
the previous stage. All stages except the last preserve the input columns, regardless of their names. Every stage
processes texts without truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import queries
from paysieve.llm.jaccard_join import drop_near_duplicates
from paysieve.llm.line_dedup import drop_repeated_lines
from paysieve.llm.mixing import mix_sources
from paysieve.operators.frames import ensure_parallelism
from paysieve.session import build_session, stage_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in the data directory.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    scored = queries.toxicity_model(spark, sf_dir).score(
        _pack_extra_columns(ensure_parallelism(docs), "text")
    )
    return _unpack_extra_columns(
        scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD), docs, "text"
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more documents and recompute ``n_chars``.

    Each such line is kept only in the document with the largest id, and duplicate rows count as one document.
    No rows are dropped: null texts and texts with every line removed become empty strings.
    """
    cleaned = _unpack_extra_columns(
        drop_repeated_lines(_pack_extra_columns(docs, "doc_id", "text")),
        docs,
        "doc_id",
        "text",
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Null, empty and blank texts form a single cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the sources to the input's word count, using each document zero to three times.

    A null source sorts last, duplicate rows count as separate documents, and texts with no words are never sampled.
    """
    input_cols = ("doc_id", "text", "source")
    return _unpack_extra_columns(
        mix_sources(
            _pack_extra_columns(docs, *input_cols), queries.rotating_weights
        ).documents,
        docs,
        *input_cols,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids`` per row; null and empty texts have no tokens."""
    return queries.tokenise_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage and reading it back."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _pack_extra_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Pack all columns except ``input_cols`` into a struct so that an operator's outputs cannot overwrite them."""
    extra_cols = [
        docs[f"`{name.replace('`', '``')}`"]
        for name in docs.columns
        if name not in input_cols
    ]
    return (
        docs.select(*input_cols, F.struct(*extra_cols).alias("others"))
        if extra_cols
        else docs
    )


def _unpack_extra_columns(
    result: DataFrame, docs: DataFrame, *input_cols: str
) -> DataFrame:
    return result.select(
        *(
            name if name in input_cols else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
