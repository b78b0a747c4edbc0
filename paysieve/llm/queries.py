"""Predefined queries. Each applies one operator to the full tables in a data directory and returns per-row results."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import byte_bpe, toxicity
from paysieve.llm.corpus import in_fold
from paysieve.llm.identifiers import ENTITY_KINDS
from paysieve.llm.jaccard_join import near_duplicate_clusters
from paysieve.llm.language_model import score_corpus
from paysieve.llm.licenses import scan_licenses
from paysieve.llm.line_dedup import drop_repeated_lines
from paysieve.llm.mixing import Source, mix_sources
from paysieve.llm.quantised_search import nearest_neighbours
from paysieve.llm.sanitisation import sanitise
from paysieve.llm.threshold_search import exact_top_k
from paysieve.operators.frames import ensure_parallelism
from paysieve.sources.tables import table_path

QUERY_STRIDE = 50
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table with all of its stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, quantised in steps of 1/256."""
    embeddings = read(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by cosine similarity."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), embeddings
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return tokenise_documents(read(spark, data_dir, "documents")).drop("token_ids")


def tokenise_documents(docs: DataFrame) -> DataFrame:
    """Tokenise with the default vocabulary and return the :func:`token_digests` columns plus ``token_ids``."""
    return byte_bpe.encode_and_decode(
        ensure_parallelism(docs.select("doc_id", "text")), byte_bpe.Vocabulary.load()
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        "token_ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the identifier spans, and all spans including sensitive terms."""

    def count_spans(kind: str) -> Column:
        return (
            F.array_size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in ENTITY_KINDS),
        F.sha2(
            _format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        count_spans("term"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of boilerplate lines dropped, and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction. Labels of ``held_out`` documents are excluded from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, data_dir).score(ensure_parallelism(docs))
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents in ``data_dir``, holding out one of five folds."""
    return toxicity.train(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~in_fold(5, 0)),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and its coverage (null and 0 if none), and all matches with offsets."""
    scanned = scan_licenses(
        ensure_parallelism(read(spark, data_dir, "documents").select("doc_id", "text"))
    )
    best_match = F.array_max(
        F.arrays_zip("licenses.aligned", "licenses.coverage", "licenses.license")
    )
    return scanned.select(
        "doc_id",
        best_match["license"].alias("license"),
        F.zeroifnull(best_match["coverage"]).alias("coverage"),
        F.array_size("licenses").cast("long").alias("n_matches"),
        _format_spans(F.col("licenses"), "license").alias("matches"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_clusters(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of seven folds ``held_out``."""
    scores = score_corpus(read(spark, data_dir, "documents"), ~in_fold(7, 2)).scores
    return scores.select("doc_id", in_fold(7, 2).alias("held_out"), *scores.columns[1:])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with :func:`rotating_weights` and return each document's sampled word count, source size and target."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    sampling_stats = mix_sources(docs, rotating_weights).ledger
    return sampling_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def _format_spans(spans: Column, name: str = "kind") -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span[name], span["start"], span["end"])
        ),
        ",",
    )
