"""Tests for reading and writing CSV and JSON. All malformed lines and payloads are synthetic."""

from __future__ import annotations

import csv
import json
import re
from itertools import permutations
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.analytics.quality import delivery_checks
from paysieve.jobs import exports
from paysieve.jobs.ingest import load_by_header
from paysieve.plans import exchange
from paysieve.schemas import PAYMENTS
from paysieve.sources import json_output
from paysieve.sources.json_output import read_sample_document
from paysieve.sources.payment_csv import HEADER, parse_lines, read_delivered_files
from paysieve.sources.payment_dataset import to_dataset, read_dataset
from paysieve.sources.store import Table
from paysieve.sources.tables import read_table
from tests.awkward import to_csv_line
from tests.support import assert_same_rows, column, make_df, make_payment, settings

UTC_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z"

# Maps each payload to its expected status and parsed fields.
PAYLOADS = {
    ' {"amount": 5} \n': ("ok", {"amount": 5.0}),
    '{"amount": 1, "amount": 2}': ("ok", {"amount": 2.0}),
    '{"amount": "junk", "amount": null}': ("ok", {"amount": None}),
    '{"Amount": 1, "client": {"amount": "x", "a": 1, "a": 2}}': (
        "ok",
        {"amount": None},
    ),
    '{"amount": 1e3, "hour_of_day": "-2.9"}': (
        "ok",
        {"amount": 1000.0, "hour_of_day": -2},
    ),
    '{"amount": -0.99, "new_device": true}': ("ok", {"amount": -0.99, "new_device": 1}),
    '{"bank_enc": 2147483647.9}': ("ok", {"bank_enc": 2147483647}),
    '{"transaction_id": 12.50, "sender_upi": 7}': (
        "ok",
        {"transaction_id": "12.50", "profile_key": None},
    ),
    '{"transaction_id": 1.0, "transaction_id": "1"}': ("ok", {"transaction_id": "1"}),
    '{"sender_upi": [true], "bank": 7}': ("ok", {"sender_upi": "[true]", "bank": None}),
    '{"sender_upi": "\\"sender_upi\\": 1.0"}': (
        "ok",
        {"sender_upi": '"sender_upi": 1.0'},
    ),
    '{"transaction_id":5,"transaction_id_as_spelt":"TXN0000000001"}': (
        "ok",
        {"transaction_id": "5"},
    ),
    '{"sender_upi":1,"sender_upi_as_spelt":"good@bank"}': ("ok", {"sender_upi": "1"}),
    '{"transaction_id":7,"x\\"transaction_id":5.0}': ("ok", {"transaction_id": "7"}),
    '{"transaction_id":{"sender_upi":5}}': (
        "ok",
        {"transaction_id": '{"sender_upi":5}'},
    ),
    '{"sender_upi": 1.50}': ("ok", {"sender_upi": "1.50", "profile_key": None}),
    f'{{"amount": 1, "sender_upi": "a@bank", "note": {"7" * 1001}}}': (
        "ok",
        {"amount": 1.0, "profile_key": "a@bank"},
    ),
    f'{{"amount": 2, "note": {"[" * 100_000}{"]" * 100_000}}}': ("ok", {"amount": 2.0}),
    f'{{"{"k" * 50_001}": 0, "amount": 3}}': ("ok", {"amount": 3.0}),
    f'{{"amount": 4.{"0" * 1001}}}': ("ok", {"amount": 4.0}),
    f'{{"transaction_id": {"7" * 1001}}}': ("ok", {"transaction_id": "7" * 1001}),
    f'{{"amount": {"7" * 1001}}}': ("bad_number", {}),
    f'{{"amount": {"[" * 1001}{"]" * 1001}}}': ("bad_number", {}),
    f'{{"amount": {"7" * 1001},}}': ("not_object", {}),
    '{"amount": -1, "transaction_id": "T"}': ("bad_number", {"transaction_id": None}),
    '{"amount": "1e3"}': ("bad_number", {}),
    '{"amount": " 1"}': ("bad_number", {}),
    '{"amount": "1\\n"}': ("bad_number", {}),
    '{"new_device": "true"}': ("bad_number", {}),
    '{"rfm_total": 1e999}': ("bad_number", {}),
    '{"bank_enc": 2147483648}': ("bad_number", {}),
    '{"hour_of_day": {}}': ("bad_number", {}),
    '{"amount": NaN}': ("not_object", {}),
    '{"amount": 1,}': ("not_object", {}),
    "{'amount': 1}": ("not_object", {}),
    '{"transaction_id": 01}': ("not_object", {}),
    "{} trailing": ("not_object", {}),
    "{}, {}": ("not_object", {}),
    "{}] ": ("not_object", {}),
    "[{}]": ("not_object", {}),
}


def make_special_char_payments(count):
    """Generate payments whose string fields are random mixes of CSV special characters."""
    rng = Random(1)

    def random_text():
        return "".join(rng.choices("a ,\"\\\n\r\t#é'\x00\uffff", k=rng.randint(1, 5)))

    return [
        make_payment(
            i,
            transaction_id=random_text() + str(i),
            sender_upi=random_text(),
            category=random_text(),
        )
        for i in range(count)
    ]


def corrupt_json(valid_json, count):
    """Return copies of a JSON string, each with one or two random character-level edits."""
    rng, texts = Random(2), []
    fragments = [
        *'{}[]",:-+.0 9eE\\\n\x00é',
        "",
        "",
        "e999",
        "9" * 12,
        "\\ud800",
        "//",
        '"amount":',
    ]
    for _ in range(count):
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randint(0, 1) :]
        texts.append(text)
    return texts


def parse_strict_json(text):
    """Parse a string with Python's JSON parser, returning None if it is not standard JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return None


def expected_status_and_amount(request):
    if not isinstance(request, dict):
        return "not_object", None
    numbers = {}
    for key in ("amount", "hour_of_day", "new_device"):
        value = request.get(key)
        if (
            isinstance(value, (bool, float))
            or isinstance(value, str)
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        ):
            numbers[key] = float(value)
        elif value is not None:
            return "bad_number", None
    amount = numbers.pop("amount", None)
    in_range = -1 < (amount or 0) < float("inf") and all(
        -(2**31) - 1 < value < 2**31 for value in numbers.values()
    )
    return ("ok", amount) if in_range else ("bad_number", None)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_lines_preserves_special_characters(spark, quoting):
    rows = [
        *make_special_char_payments(1500),
        make_payment(-1, category='long "text", ' * 20_000),
    ]
    lines = make_df(
        spark,
        "payment_lines",
        [{"raw_line": to_csv_line(list(row.values()), quoting)} for row in rows],
    )
    assert_same_rows(
        parse_lines(lines).filter("status = 'ok'").select(PAYMENTS.names),
        make_df(spark, "payments", rows),
    )


def test_line_status_reports_first_validation_error(spark):
    overrides = {
        "bad_id": {"transaction_id": ""},
        "bad_time": {"txn_ts": "2025-01-01 24:00:00"},
        "bad_amount": {"amount": "0.00"},
        "bad_hour": {"hour_of_day": 24},
        "bad_label": {"is_fraud": 2},
        "bad_signal": {"velocity_1hr": 2**31},
        "ok": {"sender_upi": "no handle"},
    }
    statuses = list(overrides)
    rows = [
        make_payment(
            1,
            **{
                key: value
                for status in statuses[i:]
                for key, value in overrides[status].items()
            },
        )
        for i in range(7)
    ]
    lines = make_df(
        spark,
        "payment_lines",
        [{"raw_line": to_csv_line(list(row.values()))} for row in rows],
    )
    assert column(parse_lines(lines), "status") == statuses


def test_line_ids_follow_file_order_across_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 2001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_delivered_files(spark, str(tmp_path))
    assert lines.filter("string(line_id) = raw_line").count() == 4000


def test_dataset_round_trips_through_csv(spark, tmp_path):
    payments = make_df(
        spark,
        "payments",
        [
            *make_special_char_payments(1500),
            make_payment(-1, amount=12345678901.23, bank=None),
        ],
    )
    output_dir = exports.export_dataset(payments, str(tmp_path))
    assert_same_rows(read_dataset(spark, output_dir), to_dataset(payments))
    for part in Path(output_dir).glob("*.csv"):
        assert part.read_text().startswith(
            f"{HEADER},sender_upi_valid,receiver_upi_valid\n"
        )


def test_load_by_header_uses_per_file_headers_and_quarantines_invalid_files(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "in"
    timestamp = "2025-01-15 12:00:00"
    input_dir.mkdir()
    header = '\ufeffis_fraud,"note, long",hour_of_day,amount,receiver_upi,sender_upi,timestamp,amount,transaction_id'
    (input_dir / "odd name [1] 50%.csv").write_bytes(
        f'{header}\r\n1,"a,b",7,2.5,x,"y\n@bank",{timestamp},9,T1\r\n'.encode()
    )
    (input_dir / "rejected.csv").write_text(
        f"transaction_id,timestamp,Amount\nT2,{timestamp},junk,too many\n"
    )

    records = (
        load_by_header(spark, str(input_dir), f"{tmp_path}/out")
        .orderBy("transaction_id")
        .collect()
    )
    assert [
        (
            row.transaction_id,
            row.status,
            row.amount,
            row.sender_upi,
            row.sender_upi_valid,
        )
        for row in records
    ] == [
        ("T1", "ok", 2.5, "y\n@bank", 0),
        ("T2", "missing_columns", None, None, None),
    ]
    (rejected,) = Table(spark, f"{tmp_path}/out/quarantine").read().collect()
    assert (
        rejected.file_name.endswith("rejected.csv")
        and rejected.absent_columns[:3] == PAYMENTS.names[2:5]
    )
    assert_same_rows(
        read_dataset(spark, str(input_dir)),
        Table(spark, f"{tmp_path}/out/payments").read(),
    )
    assert "rejected.csv" in caplog.text
    with pytest.raises(ValueError, match="No file has all required columns"):
        read_dataset(spark, f"{input_dir}/rejected.csv")


def test_delivery_check_fails_when_header_lacks_required_columns(spark):
    first_lines = [
        HEADER,
        HEADER.replace("amount,", "").replace(",is_fraud", "").replace("bank,", ""),
        "TXN1,2025",
    ]
    lines = [
        {"line_id": i, "file_name": str(i), "raw_line": line}
        for i, line in enumerate(first_lines)
    ]
    checks = delivery_checks(make_df(spark, "payment_lines", lines), "files").filter(
        "check_name = 'missing_columns'"
    )
    assert checks.first()[2:] == (2, False)


def test_large_sample_is_split_into_multiple_documents(
    spark, awkward_dir, tmp_path, monkeypatch
):
    payments = read_table(spark, awkward_dir, "payments")
    expected = read_sample_document(
        spark, exports.export_sample(payments, f"{tmp_path}/whole")
    )
    monkeypatch.setattr(json_output, "ROWS_PER_DOCUMENT", 300)
    path = exports.export_sample(payments, f"{tmp_path}/parts")
    assert sorted(part.name for part in Path(path).glob("part=*")) == [
        "part=1",
        "part=2",
        "part=3",
        "part=4",
    ]
    assert_same_rows(read_sample_document(spark, path), expected)


def test_sample_document_contains_complete_unmodified_records(
    spark, awkward_dir, tmp_path
):
    payments = read_table(spark, awkward_dir, "payments")
    path = exports.export_sample(payments, str(tmp_path))
    document = json.loads(Path(path).read_text())
    assert list(document) == [
        "schema_version",
        "generated_at",
        "record_count",
        "transactions",
    ]
    assert (document["schema_version"], document["record_count"]) == ("1.0", 1000)
    assert re.fullmatch(UTC_TIMESTAMP_PATTERN, document["generated_at"])
    field_orders = {",".join(record) for record in document["transactions"]}
    assert field_orders == {f"{HEADER},sender_upi_valid,receiver_upi_valid"}
    assert sum(record["is_fraud"] for record in document["transactions"]) == 500

    sample = read_sample_document(spark, path)
    originals = payments.join(sample, "transaction_id", "left_semi")
    assert_same_rows(sample.select(PAYMENTS.names), originals)


def test_balanced_sample_includes_all_rows_of_undersized_class(spark, small_dir):
    fraud_count = (
        read_table(spark, small_dir, "payments").filter("is_fraud = 1").count()
    )
    sample = exchange.export_balanced_sample(spark, small_dir)
    size = 500 + min(fraud_count, 500)
    assert sample.agg(
        F.count("*"), F.max("sample_no"), F.min("record_count")
    ).first() == (size, size, size)


def test_exported_predictions_are_partitioned_by_model(spark, awkward_dir, tmp_path):
    totals = exports.export_predictions(
        read_table(spark, awkward_dir, "predictions"), str(tmp_path)
    )
    totals_by_model = {row.model_used: row for row in totals.collect()}

    def read_records(output_name, partition_dir):
        parts = tmp_path.glob(f"*/{output_name}/{partition_dir.name}/*.json")
        return [
            json.loads(line) for part in parts for line in part.read_text().splitlines()
        ]

    for partition_dir in tmp_path.glob("*/summary/model=*"):
        (summary,), results = read_records("summary", partition_dir), read_records(
            "results", partition_dir
        )
        model_totals = totals_by_model.pop(summary["model_used"])
        assert re.fullmatch(UTC_TIMESTAMP_PATTERN, summary["scored_at"])
        assert summary["total"] == model_totals.total == len(results)
        assert all(
            result["model_used"] == model_totals.model_used
            and "transaction_id" in result
            for result in results
        )
    assert not totals_by_model
