"""Near-duplicate clustering using a self-join on the Jaccard similarity of word n-grams.

Exact duplicates are first collapsed into one shingle set. :mod:`~paysieve.llm.chosen_path` generates candidate pairs
from short sketches, and each pair is then verified on the full sets, so there are no false positives. Pairs are
stored as adjacency lists, and similar sets are verified together in tiles of bounded weight, so a set is shuffled
once per tile rather than once per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.arrow import to_list_array, matrix_to_list_array
from paysieve.llm.batches import map_column_in_batches, value_sizes, to_struct_array
from paysieve.llm.chosen_path import (
    SKETCH_SIZE,
    CandidatePairs,
    SearchConfig,
    find_candidates,
)
from paysieve.llm.corpus import (
    fingerprint,
    row_key,
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
    join_document_results,
)
from paysieve.llm.shingles import minhash_signatures, intersection_sizes, shingle_sets
from paysieve.operators.components import connected_components
from paysieve.operators.lookup import salted_join
from paysieve.session import Workspace, releasing_shuffles, stage_table

BYTES_PER_BATCH = 2 << 20
# A set's weight is its shingle count plus this constant, which bounds both the shingles and the sets per tile side.
BASE_SET_WEIGHT = 1000
SIDE_WEIGHT = 1_000_000
PARTNERS_PER_ROW = 16_384


def near_duplicate_clusters(
    docs: DataFrame, words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, n_copies`` for every row; other input columns are ignored.

    Two rows are linked if the Jaccard similarity of their sets of ``words``-grams is at least ``search.threshold``.
    Text is split on ASCII whitespace, and ASCII letters are lowercased. A cluster is a connected component of linked
    rows, and its ``class_id`` is its smallest id. ``n_links`` counts the other rows linked to a row, and
    ``n_copies`` counts those with identical text.

    A text shorter than ``words`` is a single n-gram, so null, empty and blank texts form one cluster. Texts are
    never truncated. Repeated rows count as exact duplicates, rows with a null id are included, and a cluster whose
    ids are all null has a null ``class_id``. Empty input returns no rows.
    """
    return _assign_clusters(docs, words, search).select(
        "doc_id", "class_id", "n_links", "n_copies"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`near_duplicate_clusters`, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    representatives = (
        _assign_clusters(docs, words, search)
        .filter("row_key = keeper")
        .groupBy("row_key")
        .count()
    )
    count_col = unique_column_name(docs, "repeats")
    with_counts = join_document_results(
        docs, representatives, lambda result: {count_col: result["count"]}
    )
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*")))).alias(
        "row"
    )
    deduplicated = (
        with_counts.filter(F.col(count_col) > 1)
        .drop(count_col)
        .groupBy(row_key())
        .agg(min_hash_row)
        .select("row.*")
    )
    return with_counts.filter(F.col(count_col) == 1).drop(count_col).union(deduplicated)


def find_similar_pairs(
    docs: DataFrame, words: int = 5, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one ``doc_id, other_id, similarity`` row per linked pair of distinct texts, with the smaller id first.

    Each text is represented by its smallest id. Otherwise the semantics match :func:`near_duplicate_clusters`, which
    is preferable when clusters are large, since the number of pairs grows quadratically with cluster size.
    """
    workspace = Workspace(docs.sparkSession, "pairs")
    _, sets, links = _similarity_join(docs, words, search, workspace)
    pairs = links.select("set_id", F.inline(F.arrays_zip("partners", "similarities")))
    for join_key, id_alias in (("set_id", "one"), ("partners", "other")):
        pairs = pairs.join(
            sets.select(
                F.col("set_id").alias(join_key), F.col("first.doc_id").alias(id_alias)
            ),
            join_key,
        )
    return pairs.selectExpr(
        "least(one, other) AS doc_id",
        "IF(one IS NULL OR other IS NULL, NULL, greatest(one, other)) AS other_id",
        "similarities AS similarity",
    )


def _assign_clusters(docs: DataFrame, words: int, search: SearchConfig) -> DataFrame:
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        rows, sets, links = _similarity_join(docs, words, search, workspace)
        roots = connected_components(links, "set_id", "root").withColumnRenamed(
            "node", "set_id"
        )
        link_counts = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
        clustered = workspace.stage(
            sets.select("set_id", "text_key", "copies", "first")
            .join(link_counts, "set_id", "left")
            .join(roots, "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id"))
        )
        labeled = salted_join(
            clustered.drop("first"),
            clustered.groupBy("root").agg(F.min("first").alias("first")),
            "root",
        )
        text_clusters = labeled.selectExpr(
            "text_key",
            "first.doc_id AS class_id",
            "first.row_key AS keeper",
            "copies - 1 + zeroifnull(linked) AS n_links",
            "copies - 1 AS n_copies",
        )
        return stage_table(
            salted_join(
                rows.select("doc_id", "row_key", "text_key"), text_clusters, "text_key"
            ),
            "classes",
        )


def _similarity_join(
    docs: DataFrame, words: int, search: SearchConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the keys of each row, one sketched set per distinct text, and the verified links."""
    if words < 1:
        raise ValueError("An n-gram needs at least one word.")
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), valid_utf8_text().alias("text")
    )
    with releasing_shuffles(docs.sparkSession):
        sketched = with_struct_fields(texts, _compute_sketch(words, search)).withColumn(
            "text_key", fingerprint(F.col("text"))
        )
        rows = workspace.stage(sketched.drop("text"))
        distinct_texts = rows.groupBy("text_key").agg(
            F.count("*").alias("copies"),
            F.min(
                F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
            ).alias("first"),
            *(F.any_value(name).alias(name) for name in ("weight", "sketch", "paths")),
        )
        sets = workspace.stage(
            distinct_texts.withColumn("set_id", F.monotonically_increasing_id())
        )
        tiles = workspace.stage(
            _tile_candidates(find_candidates(sets, search, workspace))
        )
        return (
            rows,
            sets,
            workspace.stage(
                _verify_candidates(
                    tiles, sets, texts, words, search.threshold, workspace
                )
            ),
        )


def _compute_sketch(words: int, search: SearchConfig) -> Column:
    num_hashes = SKETCH_SIZE + search.first_tokens

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = shingle_sets(texts, words)
            signatures = minhash_signatures(sets, num_hashes, search.seed)
            yield to_struct_array(
                weight=value_sizes(sets).astype(np.int64) + BASE_SET_WEIGHT,
                sketch=pa.array(
                    map(bytes, signatures[:, :SKETCH_SIZE].astype(np.uint8, order="C")),
                    pa.binary(),
                ),
                paths=matrix_to_list_array(
                    signatures[:, SKETCH_SIZE:].astype(np.int64)
                ),
            )

    return map_column_in_batches(
        F.col("text"),
        sketch_batches,
        "weight long, sketch binary, paths array<long>",
        BYTES_PER_BATCH,
    )


def _partition_partners(partner_lists: DataFrame, num_slices: Column) -> DataFrame:
    """Hash-partition each row's ``partners`` into ``num_slices`` rows, adding a ``slice`` column."""
    slice_partners = F.filter(
        "partners",
        lambda partner: F.pmod(F.hash(partner), num_slices) == F.col("slice"),
    )
    exploded = partner_lists.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return exploded.withColumn(
        "partners", F.when(num_slices == 1, F.col("partners")).otherwise(slice_partners)
    )


def _tile_candidates(candidates: CandidatePairs) -> DataFrame:
    """Deduplicate candidate pairs and assign each to exactly one tile, returning ``tile, set_id, partners``."""
    sliced = _partition_partners(
        candidates.lists, F.lit(math.ceil(candidates.largest_bucket / PARTNERS_PER_ROW))
    )
    grouped = sliced.filter("array_size(partners) > 0").groupBy("set_id", "slice")
    deduplicated = grouped.agg(
        F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"),
        F.min("anchor").alias("anchor"),
        # Round up to a power of two so that similar sets get the same value even if their estimates differ.
        F.pow(2, F.ceil(F.log2(F.ceil(F.max("crowd") / SIDE_WEIGHT))))
        .cast("int")
        .alias("sides"),
    )
    tile = F.xxhash64(
        "anchor", "sides", F.pmod(F.hash("set_id"), F.col("sides")), "slice"
    ).alias("tile")
    return _partition_partners(deduplicated, F.col("sides")).select(
        tile, "set_id", "partners"
    )


def _verify_candidates(
    tiles: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    words: int,
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return ``partners``, ``similarities``, the ``linked`` row count and a ``root`` for each linked set in each tile."""
    tiles = tiles.filter("array_size(partners) > 0")
    member_ids = F.array_distinct(
        F.flatten(F.collect_list(F.array_append("partners", F.col("set_id"))))
    )
    tile_members = workspace.stage(
        tiles.groupBy("tile").agg(F.explode(member_ids).alias("set_id"))
    )
    candidate_sets = sets.select("set_id", "copies", "first.row_key").join(
        tile_members, "set_id", "semi"
    )
    shingles = map_column_in_batches(
        F.col("text"),
        lambda batches: (shingle_sets(batch, words) for batch in batches),
        "array<long>",
        BYTES_PER_BATCH,
    )
    candidate_texts = texts.join(candidate_sets, "row_key").dropDuplicates(["set_id"])
    tile_shingles = candidate_texts.select(
        "set_id", "copies", shingles.alias("shingles")
    ).join(tile_members, "set_id")

    def verify(partner_lists: pa.Table, members: pa.Table) -> pa.Table:
        return verify_tile(partner_lists, members, threshold)

    schema = "set_id long, partners array<long>, similarities array<double>, linked long, root long"
    return (
        tiles.groupBy("tile")
        .cogroup(tile_shingles.groupBy("tile"))
        .applyInArrow(verify, schema)
    )


def verify_tile(
    partner_lists: pa.Table, members: pa.Table, threshold: float
) -> pa.Table:
    """Keep the candidate pairs that meet the threshold, and label each set with the smallest id in its component."""
    partner_lists = partner_lists.sort_by("set_id")
    members = members.sort_by("set_id")
    ids = members["set_id"].to_numpy()
    copies = members["copies"].to_numpy()
    sets = members["shingles"].combine_chunks()
    sources = np.repeat(
        np.searchsorted(ids, partner_lists["set_id"].to_numpy()),
        value_sizes(partner_lists["partners"]),
    )
    partners = np.searchsorted(
        ids, pc.list_flatten(partner_lists["partners"]).to_numpy()
    )
    overlaps = intersection_sizes(sets, sources, partners)
    sizes = value_sizes(sets)
    similarities = overlaps / (sizes[sources] + sizes[partners] - overlaps)
    is_link = similarities >= threshold
    sources = sources[is_link]
    partners = partners[is_link]

    degrees = np.bincount(sources, minlength=len(ids))
    link_counts = np.bincount(sources, copies[partners], len(ids)) + np.bincount(
        partners, copies[sources], len(ids)
    )
    has_links = link_counts > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "partners": to_list_array(degrees[has_links], ids[partners]),
            "similarities": to_list_array(degrees[has_links], similarities[is_link]),
            "linked": link_counts[has_links].astype(np.int64),
            "root": ids[_min_connected_nodes(len(ids), sources, partners)[has_links]],
        }
    )


def _min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
