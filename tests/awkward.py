"""Synthetic edge-case input tables with ties, nulls, duplicates and skewed keys."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from random import Random

from paysieve.schemas import SIGNAL_COLUMNS
from paysieve.sources.payment_csv import HEADER
from tests.support import make_payment

EDGE_CASE_ADDRESSES = [
    None,
    "",
    " pad@bank ",
    "feed@bank\n",
    "feeds@bank\n\n",
    "return@bank\r",
    "usr12x@bank",
    "ANON7@bank",
    "contest7@bank",
    "tmp1@ab",
    "123456@bank",
    "१२३४५६@bank",
    "\uff5e@bank",
    "\U0001f600@bank",
    'back\\slash,"quoted"@bank',
    "x" * 300 + "@bank",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    "ONE",
    "One ",
    "Rent, deposits",
    'Gifts "misc"',
    "Cafés",
    "#1",
    "7",
    "true",
]

# Falls in the DST gap of the test session's time zone, when clocks skip from 02:00 to 03:00.
DST_TRANSITION = datetime(2025, 3, 9, 2, 30)


def build_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    payments = [_make_payment(rng, index) for index in range(3000)]
    requests = [_make_request(rng, rng.choice(payments)) for _ in range(400)]
    return {
        "payments": payments,
        "payment_lines": _make_payment_lines(rng),
        "payment_attempts": _with_duplicates(
            rng, [_make_attempt(rng, index) for index in range(2000)]
        ),
        "predictions": _with_duplicates(
            rng, [_make_prediction(rng, payments) for _ in range(5000)]
        ),
        "score_requests": _with_duplicates(rng, _make_score_requests(requests)),
        "request_files": _make_request_files(requests),
        "label_arrivals": _with_duplicates(
            rng, [_make_label_arrival(rng, index, payments) for index in range(4000)]
        ),
    }


def _skewed_choice(
    rng: Random, hot_value: object, edge_cases: list, typical_value: object
) -> object:
    return rng.choices(
        [hot_value, rng.choice(edge_cases), typical_value], weights=[34, 8, 58]
    )[0]


def _random_address(rng: Random, hot_address: str, num_users: int) -> str | None:
    return _skewed_choice(
        rng, hot_address, EDGE_CASE_ADDRESSES, f"user{rng.randrange(num_users)}@bank"
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_payment(rng: Random, index: int) -> dict:
    is_fraud = int(rng.random() < 0.3)
    signals = {
        name: rng.choices([None, 0, 1], weights=[1, 12, 1 + 9 * is_fraud])[0]
        for name in SIGNAL_COLUMNS
    }
    signals["velocity_1hr"] = rng.choice([None, 1, 2, 9, 10, 15])
    signals["failure_count_24hr"] = rng.randrange(3 + is_fraud)
    age = timedelta(hours=int(8700 * rng.random() ** 3), microseconds=index % 2)
    typical_ts = datetime(2025, 12, 31) - age
    return make_payment(
        index,
        txn_ts=_skewed_choice(
            rng,
            DST_TRANSITION,
            [datetime(2025, 4, 1), datetime(2025, 12, 1)],
            typical_ts,
        ),
        sender_upi=_random_address(rng, "bulk@bank", 500),
        receiver_upi=_random_address(rng, "market@bank", 2000),
        amount=_skewed_choice(
            rng,
            500.0,
            [0.01, 9.99, 10.0, 40000.0, 40000.01],
            rng.randrange(1, 10_000_000) / 100,
        ),
        bank=_skewed_choice(
            rng, "One", EDGE_CASE_TEXTS, rng.choice(["One", "Two", "Three"])
        ),
        category=_skewed_choice(
            rng, "Food", EDGE_CASE_TEXTS, f"Kind {rng.randrange(3000)}"
        ),
        hour_of_day=rng.randrange(24),
        is_fraud=is_fraud,
        **signals,
    )


def _make_attempt(rng: Random, attempt_id: int) -> dict:
    offset = timedelta(
        minutes=30 * rng.randrange(-60, 60), microseconds=rng.choice([0, 0, 1])
    )
    typical_ts = DST_TRANSITION + offset
    attempted_at = _skewed_choice(
        rng,
        DST_TRANSITION,
        [datetime(1969, 12, 31, 23, 30), datetime(1970, 1, 1)],
        typical_ts,
    )
    lateness = rng.choice(
        [
            timedelta(0),
            timedelta(seconds=5),
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
        ]
    )
    return {
        "attempt_id": attempt_id,
        "attempted_at": attempted_at,
        "received_at": attempted_at + lateness,
        "sender_upi": _random_address(rng, "bulk@bank", 12),
        "outcome": rng.choice(["success", "failed", "FAILED", " failed", None]),
        "new_device": rng.choice([None, 0, 1]),
        "location_mismatch": rng.choice([None, 0, 1]),
        "is_fraud": rng.choices([None, 0, 1], weights=[5, 93, 2])[0],
    }


def _make_prediction(rng: Random, payments: list[dict]) -> dict:
    payment = _skewed_choice(rng, payments[0], [make_payment(-1)], rng.choice(payments))
    model = rng.choice(
        ["SVM", "SVM", "svm", "Random Forest", "", "a/b=c é", "Manual Rules"]
    )
    base_score = min(1.0, rng.random() * 0.9 + 0.3 * payment["is_fraud"])
    probability = _skewed_choice(
        rng,
        0.7,
        [None, 0.0, 0.07, 0.12345, 0.29, 0.39999, 0.4, 0.57, 0.69998, 1.0],
        base_score,
    )
    return {
        "transaction_id": rng.choices(
            [payment["transaction_id"], "N/A", None], weights=[90, 5, 5]
        )[0],
        "fraud_probability": None if model == "Manual Rules" else probability,
        "predicted_fraud": int(base_score > 0.6),
        "model_used": model,
        "scored_at": DST_TRANSITION + timedelta(hours=11 * rng.randrange(4)),
    }


def _make_label_arrival(rng: Random, notice_id: int, payments: list[dict]) -> dict:
    payment = _skewed_choice(
        rng,
        payments[0],
        [make_payment(-1), make_payment(-1, transaction_id=None)],
        rng.choice(payments),
    )
    delay = timedelta(days=rng.randrange(-2, 9), microseconds=rng.choice([-1, 0]))
    return {
        "notice_id": notice_id,
        "transaction_id": payment["transaction_id"],
        "labelled_at": payment["txn_ts"] + delay,
    }


def to_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_payment_lines(rng: Random) -> list[dict]:
    bad_values = ["", " 1", "-1", "+1", "1.005", "1e3", "0", "24", "2147483648", "१"]
    bad_values += ["2025-02-30 10:00:00", "2025-1-5 1:00:00"]
    lines = [None, "", HEADER, HEADER, 'TXN1,"open', "," * 14, "," * 15]
    for _ in range(600):
        values = list(
            _make_payment(
                rng, _skewed_choice(rng, 5, [9999], rng.randrange(2800, 3200))
            ).values()
        )
        values[1] = values[1].replace(microsecond=0)
        if rng.random() < 0.4:
            values[rng.randrange(15)] = rng.choice(bad_values)
        lines.append(
            to_csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        )
    return [
        {
            "line_id": i,
            "file_name": f"{i % 8}.csv",
            "delivered_at": datetime(2025, 1 + i % 4, 1),
            "raw_line": line,
        }
        for i, line in enumerate(lines)
    ]


def _make_request(rng: Random, payment: dict) -> dict:
    request = {
        key: value
        for key, value in payment.items()
        if key != "txn_ts" and rng.random() < 0.9
    }
    for key in rng.sample(
        [
            "amount",
            "velocity_1hr",
            "rfm_total",
            "bank_enc",
            "bank",
            "sender_upi",
            "note",
        ],
        2,
    ):
        request[key] = rng.choice(
            [None, None, True, 7, 7, -0.5, 12.9, "3", "-2.5", "1e3", "", -1, 3e9, [1]]
        )
    return request


def _make_score_requests(requests: list[dict]) -> list[dict]:
    payloads = [
        *map(json.dumps, requests),
        "{}",
        None,
        "",
        "[]",
        "null",
        '"{}"',
        '{"amount": 1',
        "{} {}",
    ]
    return [
        {"request_id": i, "received_at": DST_TRANSITION, "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def _make_request_files(requests: list[dict]) -> list[dict]:
    documents = [
        {"record_count": 1, "transactions": requests[:300]},
        requests[300:],
        requests[0],
        [None, 5, "{}", [], {}, {"transactions": []}],
        [],
        {"transactions": []},
        {"transactions": None},
        {"transactions": "[{}]"},
        {"transactions": {}},
        17,
    ]
    json_texts = [
        json.dumps(document, indent=i % 2 or None)
        for i, document in enumerate(documents)
    ]
    json_texts += [None, "[{}", "[] x"]
    return [
        {"file_id": i, "received_at": DST_TRANSITION, "json_text": text}
        for i, text in enumerate(json_texts)
    ]
