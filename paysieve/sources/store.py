"""Versioned storage with atomic commits, so that an interrupted job never exposes partial output.

Each write goes to a new directory and becomes visible only when the next numbered manifest appears in ``_commits``.
A manifest lists every directory in that snapshot, so readers need no listing to find them. ``_current.json`` is a
copy of the latest manifest at a fixed path, for external readers. Data files are never renamed, overwritten or
deleted, so readers see a consistent snapshot while a job runs. Concurrent writers to one location are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import from_micros, to_micros
from paysieve.sources import files

FULL = "full"
MERGED = "merged"
CURRENT_FILE = "_current.json"
KEYS_FILE = "_keys.json"
MERGE_WIDTH = 8
# Maximum number of keys to push down to the Parquet reader as a filter.
MAX_LOOKUP_KEYS = 2000

TimeRange = tuple[int, int]


class Commit(NamedTuple):
    """A committed write. ``tier`` is its compaction level, and ``span`` is its min and max timestamp."""

    number: int
    label: str
    path: str
    tier: int = 0
    span: TimeRange | None = None

    @property
    def is_full(self) -> bool:
        """Whether this commit replaces all earlier data rather than appending to it."""
        return self.label.split(".")[0] == FULL


class CommitLog:
    """The log of commits at a storage location, ordered oldest first."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._seen = 0

    def commits(self) -> list[Commit]:
        """Return all commits, including superseded ones. Unlike the other methods, this reads the full history."""
        return [
            self._content_at(version)[-1] for version in range(1, self._newest() + 1)
        ]

    def exists(self) -> bool:
        """Return whether the log has at least one commit."""
        return files.is_file(self.spark, self._marker(1))

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.exists() and (
            self.latest().label == label
            or files.is_file(self.spark, self._label_file(label))
        )

    def latest(self) -> Commit:
        """Return the latest commit."""
        return self.live()[-1]

    def live(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been written to {self.location} yet.")
        return self._content_at(self._newest())

    @contextmanager
    def new_version(self, label: str = FULL) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without an exception."""
        retained, commit = self._begin(label)
        yield commit.path
        self._commit([*retained, commit])

    def _begin(self, label: str) -> tuple[list[Commit], Commit]:
        """Start a write, returning the existing commits to retain and the new pending commit."""
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, dots, hyphens and underscores: {label!r}."
            )
        snapshot = self.live() if self.exists() else []
        # Index the latest commit's label before adding another, so it can still be found without scanning the log.
        if snapshot and not files.is_file(
            self.spark, self._label_file(snapshot[-1].label)
        ):
            files.write_text(self.spark, self._label_file(snapshot[-1].label), "")
        version = snapshot[-1].number + 1 if snapshot else 1
        commit = Commit(
            version,
            label,
            f"{self.location}/{version:010d}-{label}-{uuid.uuid4().hex[:12]}",
        )
        return [] if commit.is_full else snapshot, commit

    def _commit(self, snapshot: Sequence[Commit]) -> None:
        entries = [
            commit._replace(path=commit.path.rsplit("/", 1)[1])._asdict()
            for commit in snapshot
        ]
        manifest = {"version": snapshot[-1].number, "folders": entries}
        files.publish_json(self.spark, self._marker(snapshot[-1].number), manifest)
        files.publish_json(
            self.spark, f"{self.location}/{CURRENT_FILE}", manifest, replace=True
        )

    def _newest(self) -> int:
        """Find the latest version number by exponential search, which relies on versions being contiguous."""
        version, step = self._seen, 1
        while step:
            if files.is_file(self.spark, self._marker(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._seen = version
        return version

    def _content_at(self, version: int) -> list[Commit]:
        entries = files.read_json(self.spark, self._marker(version))["folders"]
        return [
            Commit(**entry | {"path": f"{self.location}/{entry['path']}"})
            for entry in entries
        ]

    def _marker(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}"

    def _label_file(self, label: str) -> str:
        return f"{self.location}/_labels/{label}"


class Table(CommitLog):
    """A versioned Parquet table that supports overwrite and append.

    Appends use tiered compaction: once a tier has ``merge_width`` commits, they are merged into one commit in the next
    tier. The number of directories to read therefore grows logarithmically with the number of writes, and the last
    full version is never rewritten. If a non-null ``time`` column is given, each commit records its time range so
    that range reads can prune directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time: str | None = None,
        merge_width: int = MERGE_WIDTH,
    ) -> None:
        super().__init__(spark, location)
        self.time = time
        self.merge_width = max(2, merge_width)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.scan(self.live())

    def between(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read the rows whose time is between ``start_micros`` and ``end_micros``, inclusive."""
        snapshot = self.live()
        overlapping = [
            commit
            for commit in snapshot
            if commit.span[0] <= end_micros and start_micros <= commit.span[1]
        ]
        df = (
            self.scan(overlapping) if overlapping else self.scan(snapshot[-1:]).limit(0)
        )
        return df.filter(
            F.col(self.time).between(from_micros(start_micros), from_micros(end_micros))
        )

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self.spark.read.parquet(*(commit.path for commit in commits))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.append(df, FULL)

    def append(self, df: DataFrame, label: str = "added") -> None:
        """Append ``df``. The label lets a restarted job detect that the write was already committed."""
        retained, commit = self._begin(label)
        while True:
            snapshot = [*retained, self._write(df, commit)]
            self._commit(snapshot)
            same_tier = [
                entry
                for entry in snapshot
                if entry.tier == commit.tier and not entry.is_full
            ]
            if len(same_tier) < self.merge_width:
                return
            retained = [entry for entry in snapshot if entry not in same_tier]
            commit, df = self._begin(MERGED)[1]._replace(
                tier=commit.tier + 1
            ), self._merged(self.scan(same_tier))

    def append_missing(self, df: DataFrame, keys: list[str]) -> None:
        """Append the rows whose ``keys`` are not already in the table."""
        self.append(self.missing(df, keys))

    def missing(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Anti-join ``df`` with the table on ``keys``. If the time column is a key, scan only ``df``'s time range."""
        if not self.exists():
            return df
        existing_df = (
            self.between(*get_time_range(df, self.time))
            if self.time in keys
            else self.read()
        )
        return df.join(existing_df.select(keys), keys, "left_anti").select(df.columns)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single full version."""
        self.replace(self.read())

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        df.write.parquet(commit.path)
        if not self.time:
            return commit
        return commit._replace(
            span=get_time_range(
                self.spark.read.schema(df.schema).parquet(commit.path), self.time
            )
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df


class SortedTable(Table):
    """A table whose files are sorted by ``key``, so that point lookups can skip data using Parquet page statistics."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        merge_width: int = MERGE_WIDTH,
    ) -> None:
        super().__init__(spark, location, merge_width=merge_width)
        self.key = key

    def candidates_for(self, df: DataFrame) -> DataFrame:
        """Read the rows matching the join keys in ``df``, or the full table if there are too many keys to push down."""
        keys = [
            key
            for (key,) in df.select(self.key)
            .dropna()
            .distinct()
            .limit(MAX_LOOKUP_KEYS + 1)
            .collect()
        ]
        return (
            self.read()
            if len(keys) > MAX_LOOKUP_KEYS
            else self.read().filter(F.col(self.key).isin(keys))
        )

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        return super()._write(df.sortWithinPartitions(self.key), commit)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Range-partition by key, salted with a row hash so that a skewed key can span several files."""
        return df.repartitionByRange(self.key, F.xxhash64(*df.columns))


class KeyedTable(Table):
    """A merge-on-read table that keeps, for each key, the row with the highest ``precedence`` ever written.

    An upsert writes only its own rows and readers deduplicate, so write cost is proportional to the change.
    Upserts are idempotent and order-independent. Null is a valid key and sorts lowest in ``precedence``.
    :meth:`append` requires input with unique keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        precedence: Sequence[str],
        merge_width: int = MERGE_WIDTH,
    ) -> None:
        super().__init__(spark, location, merge_width=merge_width)
        self.keys, self.precedence = keys, precedence

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which may contain duplicate keys."""
        self.append(self.winners(df))

    def read(self) -> DataFrame:
        """Read the highest-precedence row for each key.

        The base commit (the oldest and largest) is not re-aggregated, and only its key columns are scanned twice.
        """
        base_commit, *delta_commits = self.live()
        base_df = self.scan([base_commit])
        if not delta_commits:
            return base_df
        old_df = base_df.select(*self.keys, self._ranked(base_df).alias("_row")).alias(
            "old"
        )
        new_df = self._best(self.scan(delta_commits)).alias("new")
        join_cond = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        old_keys = [f"old.{key}" for key in self.keys]
        updated_df = old_df.join(new_df, join_cond, "left").select(
            *old_keys, F.greatest("old._row", "new._row").alias("_row")
        )
        inserted_df = new_df.join(
            old_df.join(new_df, join_cond, "left_semi").select(*old_keys).alias("old"),
            join_cond,
            "left_anti",
        )
        return (
            updated_df.unionByName(inserted_df)
            .select(*self.keys, "_row.*")
            .select(*base_df.columns)
        )

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the highest-precedence row per key. Partial aggregation keeps skewed keys cheap."""
        return self._best(df).select(*self.keys, "_row.*").select(*df.columns)

    def _best(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(F.max(self._ranked(df)).alias("_row"))

    def _ranked(self, df: DataFrame) -> Column:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.precedence)
        ]
        return F.struct(*self.precedence, *value_cols)

    def _write(self, df: DataFrame, commit: Commit) -> Commit:
        commit = super()._write(df, commit)
        files.write_json(
            self.spark,
            f"{commit.path}/{KEYS_FILE}",
            {"keys": self.keys, "precedence": self.precedence},
        )
        return commit

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.winners(df)


def get_time_range(df: DataFrame, time: str) -> TimeRange:
    """Return the min and max of the ``time`` column in microseconds, or ``(0, 0)`` if ``df`` is empty."""
    start_micros, end_micros = df.agg(
        *(F.zeroifnull(to_micros(agg_func(time))) for agg_func in (F.min, F.max))
    ).first()
    return start_micros, end_micros


def open_table(spark: SparkSession, location: str) -> Table:
    """Open an existing table, returning a :class:`KeyedTable` if it was written as one."""
    table = Table(spark, location)
    keys_file = f"{table.latest().path}/{KEYS_FILE}"
    return (
        KeyedTable(spark, location, **files.read_json(spark, keys_file))
        if files.exists(spark, keys_file)
        else table
    )


def register(table: Table, name: str, columns: Sequence[str] = ("*",)) -> None:
    """Register the current snapshot of an unkeyed table as a view.

    A database-qualified ``name`` creates a catalog view; any other name creates a temporary view.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(
            f"A table name may hold only letters, digits, underscores and dots: {name!r}."
        )
    if "." not in name:
        table.read().select(*columns).createOrReplaceTempView(name)
        return
    dir_names = ",".join(commit.path.rsplit("/", 1)[1] for commit in table.live())
    path_glob = (
        f"{files.qualify_path(table.spark, table.location)}/{{{dir_names}}}".replace(
            "`", "``"
        )
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM parquet.`{path_glob}`"
    )
