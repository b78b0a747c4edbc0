"""Test address patterns, risk scores, explanations and report edge cases against hand-computed values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from paysieve.analytics import evaluation, exploration, reports, senders
from paysieve.analytics.quality import acceptance_checks
from paysieve.functions import addresses
from paysieve.functions.numbers import flag, percentage, rounded_ratio
from paysieve.functions.risk import NO_SIGNAL_MESSAGE, risk_band_columns, explanation
from paysieve.functions.signals import with_rule_features
from paysieve.ml.features import SenderLookup
from tests.support import column, make_df, make_payment

# Synthetic addresses and expected flags: well formed, disposable prefix, all digits, contains a disposable pattern.
ADDRESSES = {
    "meera.k-9_@bank": (1, 0, 0, 0),
    "usr4711x@bank": (1, 1, 0, 1),
    "FAKE7Q@bank": (1, 1, 0, 0),
    "latest7@bank": (1, 0, 0, 1),
    "test@bank": (1, 0, 0, 0),
    "tmp1@ab": (0, 1, 0, 1),
    "123456@bank": (1, 0, 1, 0),
    "12345@bank": (1, 0, 0, 0),
    "१२३४५६@bank": (0, 0, 1, 0),
    "name@bank\n": (1, 0, 0, 0),
    "name@bank\r": (0, 0, 0, 0),
    " name@bank": (0, 0, 0, 0),
    "@bank": (0, 0, 0, 0),
    "": (0, 0, 0, 0),
    None: (0, 0, 0, 0),
}


def ledger(spark, *overrides):
    return make_df(
        spark,
        "payments",
        [make_payment(i, **fields) for i, fields in enumerate(overrides)],
    )


def test_address_patterns(spark):
    checks = [
        addresses.is_well_formed,
        addresses.starts_as_throwaway,
        addresses.is_all_digits,
        addresses.contains_throwaway,
    ]
    df = spark.createDataFrame([(address,) for address in ADDRESSES], "address string")
    flagged_df = df.select("address", *(flag(check("address")) for check in checks))
    assert {row[0]: row[1:] for row in flagged_df.collect()} == ADDRESSES


def test_risk_scores_and_explanations(spark):
    risk_signals = {
        "new_device": 1,
        "location_mismatch": 1,
        "prior_fraud_flag": 1,
        "sender_upi": "anon5@bank",
    }
    df = ledger(
        spark,
        {
            "amount": 40000.01,
            "hour_of_day": 3,
            "velocity_1hr": 10,
            "failure_count_24hr": 3,
            **risk_signals,
        },
        {
            "amount": 40000.0,
            "hour_of_day": 4,
            "velocity_1hr": 9,
            "failure_count_24hr": 2,
        },
        {"amount": 10.0, "hour_of_day": 23},
        {"amount": 9.99, "velocity_1hr": None, "new_device": None},
    )
    scored_df = with_rule_features(df).select(F.round("risk_score", 9), explanation())
    assert scored_df.collect() == [
        (
            14.0,
            [
                "High-value transaction (>₹40,000)",
                "Initiated during late-night hours (00:00–04:00)",
                "New/unrecognised device used",
                "Location mismatch detected",
                "Sender account has prior fraud flag",
                "High transaction velocity (10 txns/hr)",
                "Multiple recent failures (3 in 24hr)",
                "Suspicious UPI ID pattern detected (regex match)",
            ],
        ),
        (3.7, [NO_SIGNAL_MESSAGE]),
        (1.3, [NO_SIGNAL_MESSAGE]),
        (0.3, ["Micro-transaction — possible card/account testing"]),
    ]


def test_risk_bands_use_unrounded_probability(spark):
    df = spark.createDataFrame(
        [(0.39999,), (0.4,), (0.69996,), (0.7,), (None,)], "fraud_probability double"
    )
    assert df.withColumns(risk_band_columns()).collect() == [
        (0.4, "LOW", 0),
        (0.4, "MEDIUM", 0),
        (0.7, "MEDIUM", 0),
        (0.7, "HIGH", 1),
        (None, None, None),
    ]


def test_ratios_round_half_up_even_for_large_counts(spark):
    large_count = 10**18
    ratios_df = spark.range(1).select(
        percentage(F.lit(201), F.lit(20_000)),
        rounded_ratio(F.lit(large_count // 8), F.lit(large_count), 2),
        rounded_ratio(F.lit(large_count // 8 - 1), F.lit(large_count), 2),
        rounded_ratio(F.lit(1), F.lit(0), 2),
    )
    assert ratios_df.first() == (1.01, 0.13, 0.12, None)


def test_reports_handle_payments_without_fraud(spark):
    df = ledger(spark, {"bank": "One"}, {"bank": None})
    assert reports.fraud_summary(df).collect() == [(2, 0, 0.0, None, None)]
    assert reports.bank_fraud_ranking(df).select(
        "total_fraud_amount", "rnk"
    ).collect() == [(0.0, 1), (0.0, 1)]


def test_high_risk_senders_is_empty_for_single_sender(spark):
    assert reports.high_risk_senders(ledger(spark, {"is_fraud": 1})).isEmpty()


def test_sender_percentile_accounts_for_ties_beyond_limit(spark):
    df = ledger(
        spark,
        *({"sender_upi": f"s{i:03d}", "is_fraud": int(i < 4)} for i in range(101)),
    )
    top_senders_df = reports.high_risk_senders(df, top=2).select(
        "sender_upi", "fraud_amount_percentile", "fraud_rank"
    )
    assert top_senders_df.collect() == [("s000", 0.97, 1), ("s001", 0.97, 1)]


def test_rolling_fraud_rate_spans_seven_rows_across_date_gap(spark):
    days = [1, 2, 3, 4, 5, 6, 7, 28]
    df = ledger(
        spark,
        *(
            {"txn_ts": datetime(2025, 2, day), "is_fraud": int(day <= 2)}
            for day in days
        ),
    )
    assert column(reports.rolling_fraud_rate(df), "rolling_7d_fraud_rate_pct")[-2:] == [
        28.57,
        14.29,
    ]


def test_payment_matching_both_anomaly_rules_is_listed_twice(spark):
    df = ledger(spark, {"sender_upi": "tmp1@bank", "velocity_1hr": 15})
    assert column(reports.anomaly_flags(df), "flag_reason") == [
        "high_velocity",
        "suspicious_upi_pattern",
    ]


def test_ntile_breaks_ties_by_address_with_nulls_last(spark):
    for names, expected_scores in [
        ("abcde", [1, 1, 2, 2, 3, 4]),
        ("a", [1, 2]),
        ("", [1]),
    ]:
        df = ledger(spark, *({"sender_upi": name} for name in [*names, None]))
        scores = dict(
            reports.rfm_tile_leaders(df).select("sender_upi", "m_score").collect()
        )
        assert scores == dict(zip([*names, None], expected_scores))


def test_ntile_report_and_rfm_segments_compute_recency_differently(spark):
    timestamps = {
        "a": datetime(2025, 1, 2, 1),
        "b": datetime(2025, 1, 1, 23),
        "c": datetime(2025, 1, 1, 0, 30),
    }
    df = ledger(
        spark, *({"sender_upi": name, "txn_ts": ts} for name, ts in timestamps.items())
    )
    assert column(reports.rfm_tile_leaders(df), "recency_days", "sender_upi") == [
        0,
        1,
        1,
    ]
    assert column(senders.rfm_segments(df), "recency", "sender_upi") == [1, 1, 2]


def test_quartile_scores_fall_back_to_two_for_duplicate_bin_edges(spark):
    for counts, expected_scores in [
        ([1, 2, 3, 4, 5], [1, 1, 2, 3, 4]),
        ([1, 1, 1, 1, 9], [2] * 5),
    ]:
        df = ledger(
            spark,
            *(
                {"sender_upi": str(i)}
                for i, count in enumerate(counts)
                for _ in range(count)
            ),
        )
        assert (
            column(senders.rfm_segments(df), "f_score", "sender_upi") == expected_scores
        )


def test_unknown_sender_is_imputed_with_median_rfm_total(spark):
    profiles_df = spark.createDataFrame(
        [("a", 5, "Low"), ("b", 8, "Medium")],
        ["sender_upi", "rfm_total", "risk_segment"],
    )
    enriched_df = SenderLookup.of(profiles_df).attach(
        ledger(spark, {"sender_upi": "c"})
    )
    assert enriched_df.select(
        "has_profile", "rfm_total", "risk_segment_enc"
    ).collect() == [(False, 6.5, 1)]


def test_histograms_put_constant_values_in_middle_bin(spark):
    df = ledger(spark, {}, {})
    amount_bins_df = exploration.amount_histogram(df).filter("txn_count > 0")
    assert amount_bins_df.select("bin_no", "txn_count").collect() == [(26, 2)]
    profiles_df = senders.with_rfm_metrics(senders.sender_activity(df))
    rfm_bins_df = exploration.rfm_histograms(profiles_df).filter("sender_count > 0")
    assert set(rfm_bins_df.select("measure", "bin_no", "bin_start").collect()) == {
        ("recency", 21, 1.0),
        ("frequency", 21, 2.0),
        ("monetary", 21, 200.0),
    }


def test_correlation_is_null_for_constant_column(spark):
    df = ledger(
        spark,
        *(
            {"amount": 0.1, "hour_of_day": hour, "velocity_1hr": 30 - 2 * hour}
            for hour in range(9)
        ),
    )
    corr = {
        (x, y): value for x, y, _, value in exploration.correlation_matrix(df).collect()
    }
    assert (
        corr["amount", "amount"]
        is corr["amount", "hour_of_day"]
        is corr["is_fraud", "hour_of_day"]
        is None
    )
    assert round(corr["velocity_1hr", "hour_of_day"], 12) == -1


def test_model_comparison_handles_constant_negative_predictions(spark):
    scored_df = spark.createDataFrame(
        [("SVM", label, 0, 0.2) for label in (0, 0, 1)],
        ["model_used", "is_fraud", "predicted_fraud", "fraud_probability"],
    )
    assert evaluation.model_comparison(scored_df).collect() == [
        ("SVM", 0.6667, 0.0, 0.0, 0.0, 0.5, True)
    ]


def test_all_acceptance_checks_are_reported_when_columns_are_missing(spark):
    df = ledger(
        spark,
        {"transaction_id": "same", "amount": float("nan")},
        {"transaction_id": "same", "is_fraud": 2},
    )
    checks_df = acceptance_checks(df.drop("hour_of_day", "receiver_upi"), "upload")
    assert {
        row.check_name: (row.observed, row.passed) for row in checks_df.collect()
    } == {
        "row_count": (2, True),
        "fraud_share": (0, False),
        "valid_sender_share": (1, True),
        "missing_columns": (2, False),
        "bad_amounts": (1, False),
        "bad_hours": (2, False),
        "bad_labels": (1, False),
        "repeated_ids": (1, False),
    }
