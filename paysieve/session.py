"""Spark session setup, shared scratch storage, and helpers for running actions concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with tuned defaults, which do not affect job results.

    ``settings`` and any configuration from the cluster or ``spark-submit`` override the defaults.
    """
    overrides = dict(settings or {})
    # The spark-submit configuration is only visible once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    submit_conf = SparkConf()
    defaults = {
        name: value
        for name, value in DEFAULT_SETTINGS.items()
        if not submit_conf.contains(name)
    }
    builder = SparkSession.builder.appName("paysieve").config(map=defaults | overrides)
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="paysieve-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`materialize` and return it with the sum of ``value``, computed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, F.sum(value).alias("sum")))
    return checkpointed_df, observation.get["sum"] or 0


class Workspace:
    """A temporary directory in shared scratch storage for a job's intermediate tables.

    The directory is deleted when the application exits, or at the end of the ``with`` block if used in one.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(
            scratch_folder(spark, prefix)
        )
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._folder)
        self._system.delete(self._folder, True)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed once and survives executor loss."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, prefix: str) -> DataFrame:
    """Stage ``df`` as Parquet. Prefer this to :func:`materialize` for wide tables that benefit from column pruning."""
    return Workspace(df.sparkSession, prefix).stage(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so that successive passes reuse disk space.

    Contexts may overlap across threads; the last one to exit restores the session's original setting.
    """
    with _cleanup_lock:
        saved_values = _saved_cleanup_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, saved_values.pop())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def byte_size(text: str) -> int:
    """Parse a Spark size string such as ``10485760b``, ``64MB`` or ``-1`` into bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    scratch_root(spark)
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``func`` to run on first use and cache its result; concurrent callers block until it is ready."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
