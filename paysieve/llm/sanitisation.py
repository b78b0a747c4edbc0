"""Information-theoretic sanitisation, based on Sánchez and Batet (2016). Uses only built-in Spark functions.

Masking an address is not enough if a rare surname next to it still identifies the person. Such terms are detected
from corpus statistics: an entity ``e`` has information content ``-log p(e)``, and a term ``t`` reveals
``log p(e | t) / p(e)`` of it, their pointwise mutual information (PMI). The ratio of PMI to information content is
the term's *disclosure*: 0 if it is independent of the entity, and 1 if it never occurs without it. Probabilities
are fractions of all documents, and a term co-occurs with an entity if both appear anywhere in the same document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.corpus import (
    let,
    row_key,
    unique_column_name,
    valid_utf8_text,
    join_document_results,
)
from paysieve.llm.identifiers import ENTITY_KINDS, Kind, find_mentions
from paysieve.llm.spans import locate, replace_spans
from paysieve.operators.frames import with_columns_computed_once
from paysieve.operators.lookup import join_lookup, salted_join
from paysieve.session import Workspace, stage_table

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity kinds to protect and the maximum disclosure allowed per term.

    :param kinds: The entity kinds to redact.
    :param max_disclosure: Terms whose disclosure for any entity exceeds this threshold are generalised or removed.
    :param stem_length: The number of leading characters kept when a term is generalised.
    """

    kinds: Sequence[Kind] = ENTITY_KINDS
    max_disclosure: float = 0.9
    stem_length: int = 2


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add ``spans`` (``kind, start, end, replacement``; code points, end exclusive) and the ``sanitised`` text.

    Each entity mention produces a span of its kind and is replaced by the kind's name. In documents with a mention,
    each occurrence of a revealing term produces a span of kind ``term``. The term is generalised to its stem, e.g.
    ``Ko*``, if the stem is too common to exceed the disclosure threshold, and is removed otherwise. Spans are sorted
    by start, then by kind. Documents without a mention have no spans, keep their text and are never shuffled.

    Null text is treated as empty, and long texts are not truncated. Ids do not affect the result: duplicate rows
    and rows without an id are all counted and returned. Empty input produces empty output. Other columns pass
    through unless their name matches an output column.
    """
    mentions_col = unique_column_name(docs, "mentions")
    replacements_col = unique_column_name(docs, "terms")
    tagged_df = with_columns_computed_once(
        docs, {mentions_col: find_mentions(valid_utf8_text(), policy.kinds)}
    )
    sensitive_df = tagged_df.filter(F.array_size(mentions_col) > 0)
    clean_df = tagged_df.filter(F.array_size(mentions_col) == 0)
    masked_text = replace_spans(
        valid_utf8_text(),
        F.col(mentions_col),
        lambda span, length: F.repeat(F.lit(" "), length),
    )

    with Workspace(docs.sparkSession, "disclosure") as workspace:
        contexts_df = sensitive_df.select(
            row_key().alias("row_key"),
            F.array_distinct(F.col(mentions_col)["entity"]).alias("entities"),
            _distinct_terms(F.lower(valid_utf8_text())).alias("terms"),
            masked_text.alias("text"),
        )
        contexts_df = workspace.stage(
            contexts_df.withColumn("document", F.monotonically_increasing_id())
        )
        revealing_terms_df = workspace.stage(
            _find_revealing_terms(docs, contexts_df, policy, workspace)
        )
        replacements_df = stage_table(
            _build_replacement_maps(contexts_df, revealing_terms_df, policy),
            "replacements",
        )

    redacted_df = (
        join_document_results(
            sensitive_df,
            replacements_df,
            lambda row: {replacements_col: row["replacements"]},
        )
        .withColumn(
            "spans",
            _build_spans(F.col(mentions_col), masked_text, F.col(replacements_col)),
        )
        .withColumn(
            "sanitised",
            replace_spans(
                valid_utf8_text(),
                F.col("spans"),
                lambda span, length: span["replacement"],
            ),
        )
    )
    unchanged_df = clean_df.withColumns(
        {"spans": F.array().cast(SPANS_SCHEMA), "sanitised": valid_utf8_text()}
    )
    return redacted_df.drop(mentions_col, replacements_col).union(
        unchanged_df.drop(mentions_col)
    )


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return ``term, term_documents``: the document frequency of each lower-cased alphanumeric term."""
    terms_df = docs.select(
        F.explode(_distinct_terms(F.lower(valid_utf8_text()))).alias("term")
    )
    return terms_df.groupBy("term").agg(F.count("*").alias("term_documents"))


def _find_revealing_terms(
    docs: DataFrame,
    contexts_df: DataFrame,
    policy: RedactionPolicy,
    workspace: Workspace,
) -> DataFrame:
    """Return ``term, disclosure, stem_is_safe`` for the terms that exceed the disclosure threshold.

    ``contexts_df`` holds the ``entities`` and ``terms`` of each ``document`` with a mention, and its ``text`` with
    the mentions replaced by spaces.
    """
    # A mention can start or end mid-token. The fragments left after masking also count as terms of that document.
    fragments = F.array_except(_distinct_terms(F.lower("text")), "terms")
    texts_df = docs.select("text").union(
        contexts_df.select(F.array_join(fragments, " "))
    )
    num_docs = docs.count()
    frequencies_df = workspace.stage(document_frequencies(texts_df))
    terms_df = contexts_df.select(
        "document", F.explode(F.concat("terms", fragments)).alias("term")
    )

    def information_content(count_col: str) -> Column:
        return F.log(F.lit(float(num_docs)) / F.col(count_col))

    entity_information = information_content("entity_documents")

    def compute_disclosure(cooccurrences: Column) -> Column:
        return F.try_divide(
            entity_information + F.log(cooccurrences / F.col("term_documents")),
            entity_information,
        )

    # Co-occurrences cannot exceed the smaller document frequency, so prune pairs on that bound before aggregating.
    pairs_df = (
        salted_join(terms_df, frequencies_df, "term")
        .join(_deduplicate_entities(contexts_df), "document")
        .filter(
            compute_disclosure(F.least("entity_documents", "term_documents"))
            > policy.max_disclosure
        )
        .groupBy("entity", "entity_documents", "term", "term_documents")
        .agg(F.count("*").alias("together"))
    )
    disclosure = compute_disclosure(F.col("together"))
    over_limit_df = pairs_df.filter(disclosure > policy.max_disclosure)
    term_stats_df = over_limit_df.groupBy("term").agg(
        F.max(disclosure).alias("disclosure"), F.min(entity_information).alias("secret")
    )

    # A stem is at least as frequent as its most frequent term, and cannot disclose more than its information content.
    stem = F.substring("term", 1, policy.stem_length).alias("stem")
    stems_df = frequencies_df.groupBy(stem).agg(
        F.max("term_documents").alias("stem_documents")
    )
    stem_is_safe = (
        information_content("stem_documents") <= policy.max_disclosure * F.col("secret")
    ).alias("stem_is_safe")
    with_stems_df = salted_join(
        workspace.stage(term_stats_df.select("*", stem)), stems_df, "stem"
    )
    return with_stems_df.select("term", "disclosure", stem_is_safe)


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))


def _deduplicate_entities(contexts_df: DataFrame) -> DataFrame:
    """Return ``entity, document, entity_documents``, keeping one representative entity per distinct document set.

    A term has the same disclosure for all entities with the same document set, so this avoids pairing every name
    with every address in documents such as directories. A document set is identified by its size and a 128-bit hash.
    """
    entity_docs_df = contexts_df.select(
        "document", F.explode("entities").alias("entity")
    )
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "document")) for seed in range(2)]
    doc_sets_df = entity_docs_df.groupBy("entity").agg(
        F.count("*").alias("entity_documents"), F.array(*hashes).alias("hashes")
    )
    representatives_df = doc_sets_df.groupBy("entity_documents", "hashes").agg(
        F.min("entity").alias("entity")
    )
    return salted_join(entity_docs_df, representatives_df.drop("hashes"), "entity")


def _build_replacement_maps(
    contexts_df: DataFrame, revealing_terms_df: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``row_key, replacements``, mapping each document's revealing terms (original case) to replacements."""
    spellings_df = contexts_df.select(
        "row_key", F.explode(_distinct_terms(F.col("text"))).alias("spelling")
    )
    joined_df = join_lookup(
        spellings_df.withColumn("term", F.lower("spelling")), revealing_terms_df, "term"
    )
    can_generalise = F.col("stem_is_safe") & (F.length("spelling") > policy.stem_length)
    stem = F.concat(F.substring("spelling", 1, policy.stem_length), F.lit("*"))
    entries = F.collect_set(
        F.struct(
            "spelling", F.when(can_generalise, stem).otherwise(REDACTION_PLACEHOLDER)
        )
    )
    by_document = joined_df.filter("disclosure IS NOT NULL").groupBy("row_key")
    return by_document.agg(F.map_from_entries(entries).alias("replacements"))


def _build_spans(mentions: Column, masked_text: Column, replacements: Column) -> Column:
    def sortable_span(
        match: Column, order: Column, kind: Column, replacement: Column
    ) -> Column:
        offsets = match["start"].alias("start"), match["end"].alias("end")
        span = F.struct(kind.alias("kind"), *offsets, replacement.alias("replacement"))
        return F.struct(
            match["start"].alias("start"), order.alias("order"), span.alias("span")
        )

    alternation = F.array_join(F.map_keys(replacements), "|")
    pattern = F.concat(
        F.lit(f"(?<![{TERM_CHARACTERS}])(?:"),
        alternation,
        F.lit(f")(?![{TERM_CHARACTERS}])"),
    )
    matches = let(masked_text, lambda text: locate(text, pattern))
    term_spans = F.transform(
        matches,
        lambda m: sortable_span(m, F.lit(0), F.lit("term"), replacements[m["value"]]),
    )
    entity_spans = F.transform(
        mentions,
        lambda m: sortable_span(
            m,
            m["order"],
            m["kind"],
            F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]")),
        ),
    )
    all_spans = F.when(replacements.isNull(), entity_spans).otherwise(
        F.sort_array(F.concat(entity_spans, term_spans))
    )
    return F.transform(all_spans, lambda entry: entry["span"])
