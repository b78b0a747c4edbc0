from __future__ import annotations

import json
import shlex
from pathlib import Path

import pytest

from paysieve.analytics.reports import false_negatives
from paysieve.cli import main
from paysieve.sources.locations import read_input
from paysieve.sources.payment_csv import HEADER
from paysieve.sources.tables import register_tables
from tests.awkward import to_csv_line
from tests.support import assert_same_rows, expected_result, make_payment


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    """Run a CLI command and return its output; {data} and {out} expand to the input and output directories."""
    register_tables(spark, tiny_dir)

    def run_command(command, exit_code=0):
        argv = [
            arg.replace("{data}", tiny_dir).replace("{out}", str(tmp_path))
            for arg in shlex.split(command)
        ]
        assert main(argv) == exit_code
        captured = capsys.readouterr()
        return captured.out or captured.err

    return run_command


def test_csv_dataset_to_scores_end_to_end(spark, run, tmp_path):
    run("export-dataset --payments {data}/payments.parquet --output {out}/dataset")
    run("export-sample --payments csv:{out}/dataset --output {out}/sample --size 20")
    train_output = run(
        "train --payments csv:{out}/dataset --model {out}/model --only 'Logistic Regression'"
    )
    assert "Logistic Regression" in train_output
    sample_summary = json.loads(
        run(
            "score --requests json:{out}/sample --model {out}/model --output {out}/scores --document"
        )
    )
    assert sample_summary["total"] == 20
    requests = json.loads(next(tmp_path.glob("sample/*/sample.json")).read_text())[
        "transactions"
    ]
    document = json.loads(
        Path(sample_summary["folder"], "predictions.json").read_text()
    )
    assert [result["transaction_id"] for result in document["results"]] == [
        record["transaction_id"] for record in requests
    ]
    assert document["high_risk_count"] == sum(
        result["predicted_fraud"] for result in document["results"]
    )
    batch_summary = json.loads(
        run(
            "score --requests table:score_requests --model {out}/model --output {out}/scores"
        )
    )
    run("lookups --payments csv:{out}/dataset --output {out}/lookups")
    enriched_output = run(
        "score --requests table:score_requests --lookups {out}/lookups --model {out}/model --output {out}/e"
    )
    assert json.loads(enriched_output)["total"] == batch_summary["total"]
    run("score-stream --data {data} --enrich --model {out}/model --output {out}/live")
    stream_df, batch_df = (
        read_input(spark, f"{tmp_path}/{name}") for name in ("live/results", "e")
    )
    assert stream_df.count() == batch_summary["total"]
    assert_same_rows(
        stream_df.select("request_id", "fraud_probability"),
        batch_df.select("request_id", "fraud_probability"),
    )
    run(
        "reports --output {out}/review --only false_negatives --payments table:payments --predictions {out}/scores"
    )
    expected = false_negatives(
        spark.table("payments"), spark.read.json(f"{batch_summary['folder']}/results")
    )
    assert_same_rows(read_input(spark, f"{tmp_path}/review/false_negatives"), expected)
    run(
        "backfill --payments table:payments --model {out}/model --output {out}/predictions"
    )
    input_args = "--payments table:payments --predictions {out}/predictions"
    report_output = run(
        "reports --output {out}/reports --only false_negatives " + input_args
    )
    assert "false_negatives" in report_output
    assert "Logistic Regression" in run(
        "export-predictions --predictions {out}/predictions --output {out}/json"
    )


def test_validates_ingests_and_merges_delivered_files(spark, run, tmp_path):
    # Synthetic delivery: a header, a new payment and its duplicate, and a truncated line.
    new_line = to_csv_line(list(make_payment(1, transaction_id="NEW").values()))
    (tmp_path / "delivery.csv").write_text(
        "\r\n".join([HEADER, new_line, new_line, "TXN2,2025"])
    )
    assert "FAILED repeated_ids: 1.0" in run(
        "validate lines:{out}/delivery.csv", exit_code=1
    )
    assert "FAILED" not in run("validate table:payments")
    spark.sql(f"CREATE DATABASE landing LOCATION '{tmp_path}/database'")
    for _ in range(2):
        run(
            "ingest --lines lines:{out}/*.csv --output {out}/landing --name landing.payments"
        )
    catalog_df = spark.newSession().table("landing.payments")
    assert (catalog_df.count(), len(catalog_df.columns)) == (2, 17)
    assert [
        read_input(spark, f"{tmp_path}/landing/{name}").count()
        for name in ("payments", "quarantine")
    ] == [2, 1]
    run(
        "merge --payments table:payments --lines lines:{out}/delivery.csv --output {out}/merged"
    )
    assert (
        read_input(spark, f"{tmp_path}/merged/ledger").count()
        == spark.table("payments").count() + 1
    )


def test_query_stream_and_maintenance_commands(spark, run, tiny_dir, tmp_path):
    assert "total_transactions" in run("query fraud_summary --data {data}")
    run("query fraud_by_hour --data {data} --output {out}/hours")
    assert_same_rows(
        read_input(spark, f"{tmp_path}/hours"),
        expected_result(tiny_dir, "fraud_by_hour"),
    )
    run(
        "sql 'SELECT count(*) AS total_transactions FROM payments' --data {data} --output {out}/own"
    )
    assert_same_rows(
        read_input(spark, f"{tmp_path}/own"),
        expected_result(tiny_dir, "fraud_summary").select([0]),
    )
    prepared_dir = Path(
        run("prepare --payments table:payments --output {out}/prepared").strip()
    )
    assert {entry.name for entry in prepared_dir.glob("[!.]*")} == {
        "train",
        "test",
        "scaler.json",
        "class_counts.json",
    }
    run("stream anomaly-alerts --data {data} --output {out}/alerts")
    assert_same_rows(
        read_input(spark, f"{tmp_path}/alerts"),
        expected_result(tiny_dir, "stream_anomaly_flags"),
    )
    for _ in range(2):
        run("upsert-predictions --predictions table:predictions --output {out}/latest")
    assert_same_rows(
        read_input(spark, f"{tmp_path}/latest/current"),
        expected_result(tiny_dir, "upsert_latest_predictions"),
    )
    assert "rfm_histograms" in run(
        "explore --payments table:payments --output {out}/charts"
    )


def test_refreshes_profiles_incrementally(spark, run, tiny_dir, tmp_path):
    for period, month_filter in [("first", "<= 6"), ("second", "> 6")]:
        spark.table("payments").filter(
            f"month(txn_ts) {month_filter}"
        ).createOrReplaceTempView("increment")
        run(
            f"refresh-profiles --payments table:increment --period {period} --output {{out}}/profiles"
        )
    expected = expected_result(tiny_dir, "rfm_segments")
    actual = read_input(spark, f"{tmp_path}/profiles").filter("sender_upi IS NOT NULL")
    assert_same_rows(actual.select(expected.column_names), expected)


def test_oversized_sample_exports_all_payments(spark, run):
    path = run(
        "export-sample --payments table:payments --output {out}/sample --size 999999"
    ).strip()
    assert (
        json.loads(Path(path).read_text())["record_count"]
        == spark.table("payments").count()
    )


def test_invalid_inputs_fail_with_clear_errors(run):
    assert "no input at" in run(
        "score --requests json:{out}/nowhere --model {out}/m --output {out}/o",
        exit_code=2,
    )
    assert "Nothing has been written" in run(
        "score --json {} --model {out}/m --output {out}/o", exit_code=2
    )
    with pytest.raises(SystemExit):
        run("score --model {out}/m --output {out}/o")
