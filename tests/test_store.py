from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from paysieve.functions.times import DAY_MICROS
from paysieve.session import Workspace, byte_size, scratch_folder, scratch_root
from paysieve.sources.store import (
    CURRENT_FILE,
    MAX_LOOKUP_KEYS,
    KeyedTable,
    SortedTable,
    Table,
    open_table,
)


def rows(spark, *values):
    return spark.createDataFrame(values, "key string, version int, text string")


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd name, with a comma"))
    table.replace(rows(spark, ("a", 1, "kept")))
    with pytest.raises(KeyboardInterrupt), table.new_version() as version_dir:
        rows(spark, ("a", 2, "half written")).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert table.read().collect() == [("a", 1, "kept")]


def test_replace_preserves_earlier_snapshots_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1, "old")))
    table.append(rows(spark, ("b", 1, "old")))
    snapshot_df = table.read()
    table.replace(rows(spark, ("c", 1, "new")))
    assert (snapshot_df.count(), table.read().collect()) == (2, [("c", 1, "new")])
    assert (tmp_path / "notes.txt").exists()


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        Table(spark, str(tmp_path)).read()


@pytest.mark.parametrize("merge_width", [2, 3, 64])
def test_upsert_keeps_latest_version_with_and_without_compaction(
    spark, tmp_path, merge_width
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], merge_width)
    table.upsert(
        rows(
            spark,
            ("a", 5, "newest"),
            ("a", 1, "older"),
            (None, 1, "old"),
            ("b", None, "lowest"),
        )
    )
    table.upsert(rows(spark, ("c", 1, "untouched")))
    table.upsert(rows(spark, (None, 2, None)))
    table.upsert(rows(spark, ("a", 4, "late but older"), ("b", 0, "above null")))
    expected = {
        ("a", 5, "newest"),
        ("b", 0, "above null"),
        ("c", 1, "untouched"),
        (None, 2, None),
    }
    actual = open_table(spark, str(tmp_path)).read().collect()
    assert (len(actual), set(actual)) == (4, expected)
    assert len(table.live()) < merge_width


def test_compaction_limits_directory_count_without_rewriting_base(spark, tmp_path):
    table = Table(spark, str(tmp_path), time="at", merge_width=3)

    def make_day_df(day):
        return spark.sql(
            f"SELECT {day} AS day, TIMESTAMP_NTZ '1970-01-01' + INTERVAL {day} DAYS AS at"
        )

    table.replace(make_day_df(0))
    (base,), dir_counts = table.live(), []
    for day in range(1, 29):
        table.append(make_day_df(day), f"day{day}")
        dir_counts.append(len(table.live()))
    assert max(dir_counts) == 7 and dir_counts[-1] == 3 and table.live()[0] == base
    assert sorted(row.day for row in table.read().collect()) == list(range(29))
    assert table.holds("day2") and table.holds("day28") and not table.holds("day29")
    latest_df = table.between(28 * DAY_MICROS, 40 * DAY_MICROS)
    assert [row.day for row in latest_df.collect()] == [28] and len(
        latest_df.inputFiles()
    ) == 1


def test_manifest_points_external_readers_to_current_version(spark, tmp_path):
    for text in ("old", "new"):
        Table(spark, str(tmp_path)).replace(rows(spark, ("a", 1, text)))
    (entry,) = json.loads((tmp_path / CURRENT_FILE).read_text())["folders"]
    assert spark.read.parquet(str(tmp_path / entry["path"])).collect() == [
        ("a", 1, "new")
    ]


def test_sorted_table_skips_most_rows_for_small_key_lookups(spark, tmp_path):
    def make_keys_df(start, stop):
        return spark.range(start, stop).selectExpr("md5(string(id)) AS key", "id")

    table = SortedTable(spark, str(tmp_path), "key", merge_width=2)
    table.append(make_keys_df(0, 300_000))
    table.append(make_keys_df(300_000, 600_000))
    candidates_df = table.candidates_for(make_keys_df(299_999, 300_001))
    assert sorted(row.id for row in candidates_df.collect()) == [299_999, 300_000]
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000

    assert table.candidates_for(rows(spark, (None, 1, "no key"))).count() == 0
    assert (
        table.candidates_for(make_keys_df(0, MAX_LOOKUP_KEYS)).count()
        == MAX_LOOKUP_KEYS
    )
    assert table.candidates_for(make_keys_df(0, MAX_LOOKUP_KEYS + 1)).count() == 600_000


def test_workspace_deletes_staged_tables_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        staged_file = Path(
            workspace.stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
    assert not staged_file.parents[1].exists() and staged_file.parents[2].exists()


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "paysieve-") in scratch_folder(
        spark, "anything"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_byte_size_parses_size_strings():
    assert [byte_size(text) for text in ("-1", "10485760b", "64MB", "2g")] == [
        -1,
        10 << 20,
        64 << 20,
        2 << 30,
    ]
