"""Helpers for running streaming queries with exactly-once table writes.

Each job stores its checkpoint alongside its tables. Every write is labelled with its micro-batch ID, so a batch
that Spark replays after a restart is detected and not written again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysieve.sources.store import KeyedTable, Table

# State never expires in these jobs, so store it in RocksDB instead of on the heap, unless the session overrides this.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    location: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval`` (e.g. ``30 seconds``); if omitted, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{location}/_checkpoint"
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def batch_label(batch_id: int) -> str:
    """Return the label used as the idempotency key for a micro-batch's writes."""
    return f"batch{batch_id}"


def append_idempotently(table: Table, rows: DataFrame, label: str) -> None:
    """Append a micro-batch's rows to ``table`` unless a write with this label is already committed."""
    if table.holds(label):
        # Stateful operators commit their state only when the batch is consumed.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, label)


def store_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Add a ``batch_id`` column and write the rows with :func:`append_idempotently`."""
    append_idempotently(
        table,
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")),
        batch_label(batch_id),
    )


def filter_earlier_batches(stored_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows :func:`store_batch` wrote before ``batch_id``, excluding any earlier attempt at this batch."""
    return stored_df.filter(F.col("batch_id") < batch_id).drop("batch_id")


class AppendJob:
    """Base class for streaming jobs that write to a single append-only table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = Table(spark, location)

    def _start(self, rows: DataFrame, interval: str | None) -> StreamingQuery:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_idempotently(self._table, batch_df, batch_label(batch_id))

        return start_stream(rows, self._table.location, append_batch, interval)

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self._table.read()


class AggregationJob:
    """Base class for streaming aggregations that upsert changed groups into a single table.

    There is no watermark, so late rows are always counted and group state never expires.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]) -> None:
        self._table = KeyedTable(spark, location, keys, ["batch_id"])

    def _start(self, totals: DataFrame, interval: str | None) -> StreamingQuery:
        upsert = partial(store_batch, self._table)
        return start_stream(
            totals, self._table.location, upsert, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_id")
