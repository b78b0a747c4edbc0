"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paysieve.jobs.scoring import score_messages
from paysieve.sources.tables import read_table, stream_table
from paysieve.streaming.alerts import AnomalyAlerts, MissedFraudAlerts, VelocityAlerts
from paysieve.streaming.attempts import AttemptScorer
from paysieve.streaming.totals import FraudTrend, RiskLabelCounts, SenderTotals
from tests.support import (
    assert_same_rows,
    expected_result,
    run_sql,
    stopping_before_commit,
)

NUM_CHUNKS = 3


class IncrementalSource:
    """File source that copies tables from ``source_dir`` into a streaming input directory one chunk at a time."""

    def __init__(self, spark, source_dir, folder, order_by=None):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder / "inbox"
        self.order_by = order_by

    def deliver(self, name, chunk):
        table = pq.read_table(f"{self.source_dir}/{name}.parquet")
        table = table.sort_by(self.order_by) if self.order_by else table
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(np.array_split(np.arange(len(table)), NUM_CHUNKS)[chunk]),
            self.folder / "arriving",
        )
        (self.folder / "arriving").rename(
            self.folder / f"{name}.parquet" / f"{chunk}.parquet"
        )

    def stream(self, name):
        return stream_table(self.spark, str(self.folder), name, files_per_trigger=1)


def run_with_restarts(source, job_factory, tables, failing_table=""):
    """Run a new job for each chunk, injecting failures, and return the final job.

    The second chunk fails before a table commit and is retried. The third is replayed after its
    checkpoint commit file is deleted.
    """

    def run_job():
        job = job_factory()
        job.start(*map(source.stream, tables)).awaitTermination()
        return job

    for chunk in range(NUM_CHUNKS):
        for position, name in enumerate(tables):
            source.deliver(name, (chunk + position) % NUM_CHUNKS)
        if chunk == 1:
            with stopping_before_commit(failing_table), pytest.raises(
                StreamingQueryException
            ):
                run_job()
        run_job()
    for commit_file in source.folder.parent.glob(
        f"out/_checkpoint/commits/*{NUM_CHUNKS - 1}*"
    ):
        commit_file.unlink()
    return run_job()


@pytest.mark.parametrize(
    ("job", "tables", "result"),
    [
        (FraudTrend, ["payments"], "stream_fraud_trend"),
        (SenderTotals, ["payments"], "stream_sender_totals"),
        (RiskLabelCounts, ["predictions"], "stream_risk_label_counts"),
        (AnomalyAlerts, ["payments"], "stream_anomaly_flags"),
        (MissedFraudAlerts, ["payments", "predictions"], "stream_missed_fraud"),
    ],
)
def test_output_is_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job, tables, result
):
    final_job = run_with_restarts(
        IncrementalSource(spark, awkward_dir, tmp_path),
        lambda: job(spark, f"{tmp_path}/out"),
        tables,
    )
    assert_same_rows(
        final_job.trend() if job is FraudTrend else final_job.read(),
        expected_result(awkward_dir, result),
    )


def test_out_of_order_streams_join_without_state_store(spark, tiny_dir, tmp_path):
    source = IncrementalSource(spark, tiny_dir, tmp_path)
    tables = ["payments", "predictions"]
    for chunk in range(NUM_CHUNKS):
        source.deliver("payments", chunk)
        source.deliver("predictions", NUM_CHUNKS - 1 - chunk)
        job = MissedFraudAlerts(spark, f"{tmp_path}/out")
        job.start(*map(source.stream, tables)).awaitTermination()
    assert_same_rows(job.read(), expected_result(tiny_dir, "stream_missed_fraud"))
    assert not (tmp_path / "out/_checkpoint/state").exists()


@pytest.mark.parametrize(
    ("tables", "order_by"),
    [
        ("small_dir", "received_at"),
        ("awkward_dir", "received_at"),
        ("awkward_dir", None),
    ],
)
def test_late_attempts_backfill_alerts_and_stale_attempts_are_quarantined(
    spark, request, tmp_path, tables, order_by
):
    data_dir = request.getfixturevalue(tables)
    source = IncrementalSource(spark, data_dir, tmp_path, order_by)
    job = run_with_restarts(
        source,
        lambda: VelocityAlerts(spark, f"{tmp_path}/out"),
        ["payment_attempts"],
        "alerts",
    )
    assert_same_rows(job.read(), expected_result(data_dir, "stream_velocity_alerts"))
    stale_query = "SELECT DISTINCT * FROM payment_attempts WHERE received_at > attempted_at + INTERVAL 24 HOURS"
    assert_same_rows(job.too_late.read(), run_sql(data_dir, stale_query))


def test_scored_attempts_are_unaffected_by_batch_boundaries_and_restarts(
    spark, awkward_dir, model_location, tmp_path
):
    source = IncrementalSource(
        spark,
        awkward_dir,
        tmp_path,
        [("received_at", "ascending"), ("attempt_id", "ascending")],
    )
    job_factory = partial(AttemptScorer, spark, model_location, f"{tmp_path}/out")
    job = run_with_restarts(source, job_factory, ["payment_attempts"], "frauds")
    expected = expected_result(awkward_dir, "signals_on_arrival")
    assert_same_rows(job.read().select(expected.column_names), expected)
