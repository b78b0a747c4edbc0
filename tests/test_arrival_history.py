"""Compare point-in-time history signals with a brute-force count over previously received attempts."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.analytics import history
from paysieve.session import materialize
from tests.support import to_pandas


def make_attempts(spark, n_rows, half_hours_expr):
    """Create attempts for three senders and a null sender in arrival order, two per ``received_at`` timestamp."""
    df = spark.range(n_rows).selectExpr(
        "id AS attempt_id",
        "string(nullif(pmod(hash(id, 1), 4), 3)) AS sender_upi",
        f"timestamp_seconds(1800 * ({half_hours_expr})) AS attempted_at",
        "timestamp_seconds(10000000 + id DIV 2) AS received_at",
        "element_at(array('FAILED', 'success', NULL), pmod(hash(id, 2), 3) + 1) AS outcome",
        "int(pmod(hash(id, 3), 150) = 0) AS is_fraud",
    )
    return materialize(df)


@pytest.mark.parametrize(
    "half_hours",
    ["id DIV 5 - pmod(hash(id), 60) * int(id % 3 = 0)", "pmod(hash(id), 70)", "0"],
)
def test_signals_count_only_previously_received_attempts(spark, half_hours):
    attempts_df = make_attempts(spark, 900, half_hours)
    history_df = attempts_df.where("attempt_id < 100").select(*history.HISTORY_COLUMNS)
    actual = to_pandas(
        history.with_point_in_time_signals(
            attempts_df.where("attempt_id >= 100"), history_df
        )
    )
    attempts_pdf = to_pandas(attempts_df)
    assert sorted(actual.attempt_id) == list(range(100, 900))
    for attempt in actual.itertuples():
        prior_attempts = attempts_pdf[
            (attempts_pdf.attempt_id < attempt.attempt_id)
            & (attempts_pdf.sender_upi == attempt.sender_upi)
        ]
        hours_ago = (
            attempt.attempted_at - prior_attempts.attempted_at
        ) / np.timedelta64(1, "h")
        assert attempt.velocity_1hr == 1 + hours_ago.between(0, 1).sum()
        assert (
            attempt.failure_count_24hr
            == (
                hours_ago.between(0, 24, "right") & (prior_attempts.outcome == "FAILED")
            ).sum()
        )
        assert (
            attempt.prior_fraud_flag
            == ((hours_ago > 0) & (prior_attempts.is_fraud == 1)).any()
        )


def test_in_order_attempts_of_hot_sender_are_sorted_once_not_per_bit(
    spark, monkeypatch
):
    row_counts = []
    original_with_lookback_counts = history.with_lookback_counts

    def record_row_count(events, *args):
        row_counts.append(events.count())
        return original_with_lookback_counts(events, *args)

    monkeypatch.setattr(history, "with_lookback_counts", record_row_count)
    attempts_df = make_attempts(spark, 4000, "id - 20 * int(id % 50 = 0)")
    assert (
        history.with_point_in_time_signals(
            attempts_df, attempts_df.select(*history.HISTORY_COLUMNS).limit(0)
        ).count()
        == 4000
    )
    assert sum(row_counts) < 4000
