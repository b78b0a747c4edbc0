"""Tests for batch job outputs, idempotency and recovery after a failure."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysieve.functions.vectors import FEATURES_COLUMN, unpack_features
from paysieve.jobs import chain, publish, scoring
from paysieve.jobs.ingest import LandingZone, Ledger
from paysieve.jobs.preparation import PreparedDataset, publish_training_set
from paysieve.ml.bundle import ModelBundle
from paysieve.ml.features import feature_matrix
from paysieve.ml.forest import ForestModel
from paysieve.ml.logistic import LogisticModel
from paysieve.ml.smote import ClassCounts
from paysieve.schemas import FEATURES, LOGISTIC, PAYMENT_DATASET
from paysieve.sources.score_json import read_scores
from paysieve.sources.store import Table, CommitLog
from paysieve.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    to_pandas,
    assert_same_rows,
    expected_result,
    stopping_before_commit,
)


def test_ingestion_resumes_without_duplicates(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "payment_lines")
    landing = LandingZone(spark, str(tmp_path))
    with stopping_before_commit("quarantine"), pytest.raises(SimulatedCrash):
        landing.ingest(lines.where("line_id < 300"))
    landing.ingest(lines)
    landing.ingest(lines, name="landed")
    assert_same_rows(
        landing.outcomes(), expected_result(awkward_dir, "ingest_payment_files")
    )
    assert spark.table("landed").columns == PAYMENT_DATASET.names
    quarantined = landing.quarantine.read().drop("status")
    assert quarantined.subtract(lines.select(quarantined.columns)).isEmpty()


def test_merge_is_order_independent_and_recovers_from_crash(
    spark, awkward_dir, tmp_path
):
    payments, lines = (
        read_table(spark, awkward_dir, name) for name in ("payments", "payment_lines")
    )
    ledger = Ledger(spark, str(tmp_path))
    ledger.start_from(payments)
    with stopping_before_commit("ledger"), pytest.raises(SimulatedCrash):
        ledger.merge(lines)
    assert_same_rows(ledger.read().select(payments.columns), payments)
    for months in ([4], [1, 2], [3, 4]):
        ledger.start_from(payments)
        ledger.merge(lines.where(F.month("delivered_at").isin(months)))
    assert_same_rows(
        ledger.read(), expected_result(awkward_dir, "merge_payment_deliveries")
    )
    statuses = expected_result(awkward_dir, "ingest_payment_files")[
        "status"
    ].to_pylist()
    assert ledger.quarantine.read().count() == len(statuses) - statuses.count("ok")


def test_republishing_a_report_overwrites_it(spark, tiny_dir, tmp_path):
    inputs = [read_table(spark, tiny_dir, name) for name in ("payments", "predictions")]
    for _ in range(2):
        publish.publish_reports(*inputs, str(tmp_path), only=["fraud_by_hour"])
    assert [report_dir.name for report_dir in tmp_path.iterdir()] == ["fraud_by_hour"]
    assert_same_rows(
        Table(spark, f"{tmp_path}/fraud_by_hour").read(),
        expected_result(tiny_dir, "fraud_by_hour"),
    )
    with pytest.raises(ValueError, match="Unknown reports"):
        publish.publish_reports(*inputs, str(tmp_path), only=["nonsense"])


def test_published_training_set_includes_class_counts_and_reusable_scaler(
    spark, awkward_dir, tmp_path
):
    publish_training_set(read_table(spark, awkward_dir, "payments"), str(tmp_path))
    prepared = PreparedDataset.load(spark, str(tmp_path))
    assert (
        ClassCounts.of(prepared.train.where("origin = 'train'"))
        == prepared.before_balancing
    )
    assert (
        ClassCounts.of(prepared.train)
        == prepared.after_balancing
        == prepared.before_balancing.balanced()
    )

    unscaled = spark.createDataFrame(expected_result(awkward_dir, "feature_matrix"))
    held_out = unscaled.withColumnRenamed("transaction_id", "row_id").join(
        prepared.train, "row_id", "left_anti"
    )
    rescaled = held_out.withColumn(FEATURES_COLUMN, prepared.scaler.vector()).select(
        "row_id", *unpack_features(FEATURES)
    )
    assert_same_rows(prepared.test.select(rescaled.columns), rescaled)


def test_batch_scoring_writes_results_quarantine_and_summary(
    spark, awkward_dir, model_location, tmp_path
):
    run = scoring.score_documents(
        read_table(spark, awkward_dir, "request_files"), model_location, str(tmp_path)
    )
    requests = spark.createDataFrame(expected_result(awkward_dir, "read_request_files"))
    keys = ["file_id", "request_no"]
    expected = ModelBundle.load(spark, model_location).score(
        requests.where("status = 'ok'"), keys
    )
    assert_same_rows(run.results.drop("scored_at"), expected.drop("scored_at"))
    assert_same_rows(
        run.quarantine.select(*keys, "status"),
        requests.where("status != 'ok'").select(*keys, "status"),
    )

    summary = json.loads(Path(run.folder, "summary.json").read_text())
    parts = Path(run.folder).glob("results/*.json")
    written = [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]
    assert {result["scored_at"] for result in written} == {summary["scored_at"]}
    assert summary["total"] == len(written)
    assert (
        summary["high_risk_count"]
        == sum(result["predicted_fraud"] for result in written)
        > 0
    )


def test_large_run_writes_multipart_document_and_reads_back_in_all_formats(
    spark, model_location, tmp_path
):
    messages = spark.range(100_001).selectExpr(
        "id AS request_id", "to_json(struct(id AS transaction_id)) AS payload"
    )
    run = scoring.score_messages(messages, model_location, f"{tmp_path}/run")
    run.write_document(f"{tmp_path}/predictions.json")
    first, second = (
        json.loads(part.read_text())
        for part in sorted(tmp_path.glob("predictions.json/part=*/part-*"))
    )
    assert [
        result["request_id"] for part in (first, second) for result in part["results"]
    ] == list(range(100_001))
    assert second == run.summary | {"part": 2, "parts": 2, "results": second["results"]}

    expected = read_scores(spark, run.folder)
    written = expected.drop("file_id", "request_no")
    assert (
        written.exceptAll(run.results.select(written.columns)).isEmpty()
        and written.count() == 100_001
    )
    assert expected.exceptAll(
        read_scores(spark, f"{tmp_path}/predictions.json")
    ).isEmpty()
    (tmp_path / "indented.json").write_text(json.dumps(second, indent=2))
    assert_same_rows(
        read_scores(spark, f"{tmp_path}/indented.json"),
        expected.where("request_id = 100000"),
    )


def test_score_payload_uses_defaults_for_missing_fields(
    spark, model_location, tmp_path
):
    risky_payload = '{"amount": 91000, "hour_of_day": 1, "velocity_1hr": 20, "new_device": 1, "sender_upi": "tmp77@bank"}'
    result = scoring.score_payload(
        spark, risky_payload, model_location, str(tmp_path)
    ).results.first()
    assert (result.transaction_id, result.risk_label, result.model_used) == (
        "N/A",
        "HIGH",
        LOGISTIC,
    )
    assert len(result.explanation) == 5
    assert (
        scoring.score_payload(spark, "[]", model_location, str(tmp_path)).summary[
            "total"
        ]
        == 0
    )


def test_resumed_backfill_scores_only_missing_rows(
    spark, awkward_dir, model_location, tmp_path
):
    payments = read_table(spark, awkward_dir, "payments")
    location = str(tmp_path)
    with stopping_before_commit("", number=3), pytest.raises(SimulatedCrash):
        scoring.backfill(payments, model_location, location)
    partial_df = Table(spark, location).read()
    backfilled_df = scoring.backfill(
        payments, model_location, location, name="backfilled"
    )
    assert (
        0 < partial_df.count() < payments.count() == spark.table("backfilled").count()
    )
    assert partial_df.subtract(backfilled_df).isEmpty()
    assert_same_rows(
        backfilled_df.drop("scored_at"),
        ModelBundle.load(spark, model_location).score(payments).drop("scored_at"),
    )


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path
):
    payments = read_table(spark, awkward_dir, "payments")
    trainers = {LOGISTIC: LogisticModel.fit}
    with stopping_before_commit("predictions"), pytest.raises(SimulatedCrash):
        chain.run_train_score_review(payments, str(tmp_path), trainers)
    review_pdf = to_pandas(
        chain.run_train_score_review(payments, str(tmp_path), trainers)
    )
    for stage in ("dataset", "sample", "model", "predictions", "missed_fraud"):
        assert len(CommitLog(spark, f"{tmp_path}/{stage}").commits()) == 1
    assert sorted(review_pdf.sample_no) == list(range(1, 1001))
    false_negatives = to_pandas(Table(spark, f"{tmp_path}/missed_fraud").read())
    assert (
        set(false_negatives.transaction_id)
        == set(review_pdf.transaction_id[review_pdf.missed])
        != set()
    )
