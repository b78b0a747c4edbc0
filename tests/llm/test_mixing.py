from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    assign_blocks_to_shards,
    mix_sources,
    feistel_permute,
    shard_draw_ranges,
)
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    to_sorted_tuples,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)


def assert_near_targets(ledger_rows):
    by_source = defaultdict(list)
    for row in ledger_rows:
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in rows if row.size} or {0}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )


def test_excess_over_cap_is_redistributed_by_weight():
    sizes = {"a": 900, "b": 10, "c": 90, "d": 0, None: 1000}
    targets = compute_capped_targets(
        sizes, {"a": 1, "b": 2, "c": 1, "d": 5, None: 3}, MixConfig()
    )
    assert targets == {"a": 425, "b": 30, "c": 270, "d": 0, None: 1275}
    assert compute_capped_targets(sizes, {"b": 1}, MixConfig()) == dict.fromkeys(
        sizes, 0
    ) | {"b": 30}
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets(sizes, {"a": -1}, MixConfig())


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_feistel_permute_returns_key_dependent_permutation(size):
    first, second = (
        feistel_permute(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_source_counts_per_shard_follow_hypergeometric_distribution():
    counts = np.array(
        [
            shard_draw_ranges(np.array([300, 700]), 5, 3, seed)[1][0]
            for seed in range(2000)
        ]
    )
    assert counts.mean() == pytest.approx(200 * 0.3, rel=0.01)
    assert counts.var() == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    quotas = [500, 0, 1, 77]
    rows = assign_blocks_to_shards(spark, np.array(quotas), 7, seed=3).collect()
    assert sorted(row[1:] for row in rows) == [
        (i, block) for i, quota in enumerate(quotas) for block in range(quota)
    ]
    assert set(Counter(row.shard for row in rows).values()) == {82, 83}


def test_query_meets_source_targets(spark, small_dir):
    ledger_rows = queries.source_mix(spark, small_dir).collect()
    texts = dict(
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert sorted((row.doc_id, row.size) for row in ledger_rows) == sorted(
        (id, len(split_words(t))) for id, t in texts.items()
    )
    targets = dict(sorted((row.source, row.target) for row in ledger_rows))
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in ledger_rows))
    assert [target / min(targets.values()) for target in targets.values()][
        :4
    ] == pytest.approx([1, 2, 3, 1])
    assert_near_targets(ledger_rows)
    for source, target in targets.items():
        assert sum(
            row.taken for row in ledger_rows if row.source == source
        ) == pytest.approx(target, rel=0.02)


def test_mix_of_edge_cases_matches_ledger_regardless_of_partitioning(spark):
    rows = [
        (i, random_text(i, 5 + i % 40), ("hot", "hot", None, "rare")[i % 4])
        for i in range(600)
    ]
    rows += (
        [(*row, "odd") for row in edge_case_rows()]
        + [(7, "the very same row", "hot")] * 300
        + [(8, "", "wordless")]
    )
    docs = with_conflicting_columns(
        documents(spark, rows, ", source string"), "size", "shard", "document", "name"
    )
    weights = {"hot": 1, None: 1, "rare": 9, "odd": 7, "wordless": 1}
    config = MixConfig(block_words=50, shard_words=10_000)
    mixed_df, ledger_df = mix_sources(docs, weights, config)

    ledger_rows = ledger_df.collect()
    mixed_rows = mixed_df.select("shard", "doc_id", "text", "source", "epoch").collect()
    assert len(ledger_rows) == len(rows)
    assert_near_targets(ledger_rows)
    assert Counter(row.doc_id for row in mixed_rows) == sum(
        (
            Counter({row.doc_id: row.taken // row.size})
            for row in ledger_rows
            if row.size
        ),
        Counter(),
    )
    assert (
        len(list(groupby(row.shard for row in mixed_rows)))
        == len({row.shard for row in mixed_rows})
        > 5
    )
    assert len(list(groupby(row.source for row in mixed_rows))) > len(mixed_rows) / 3
    assert_columns_preserved(mixed_df, docs, "shard")

    rerun_df = mix_sources(docs.repartition(5), weights, config).documents
    assert to_sorted_tuples(
        rerun_df.select("shard", "doc_id", "text", "source", "epoch")
    ) == to_sorted_tuples(mixed_rows)


def test_empty_input_returns_empty_mix(spark):
    mixed_df, ledger_df = mix_sources(
        documents(spark, [], ", source string"), queries.rotating_weights
    )
    assert mixed_df.collect() == ledger_df.collect() == []
