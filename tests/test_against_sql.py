"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from paysieve.plans import catalog, sql
from tests.support import (
    QueryResults,
    assert_same_rows,
    column,
    expected_result,
    simulate_executor_loss,
)

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def results(spark, request):
    return QueryResults(spark, request.getfixturevalue(request.param), QUERIES_WITH_SQL)


@pytest.mark.parametrize(
    "name", ["attempt_risk_signals", "fraud_rings", "review_queue", "standard_scale"]
)
def test_result_survives_executor_loss(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected_result(awkward_dir, name))


@pytest.mark.parametrize(
    ("name", "sorted_by", "descending"),
    [
        ("fraud_by_hour", "fraud_rate_pct", True),
        ("high_risk_senders", "fraud_amount", True),
        ("rolling_fraud_rate", "txn_date", False),
        ("category_bank_heatmap", "fraud_pct", True),
        ("rfm_tile_leaders", "rfm_total", True),
        ("anomaly_flags", "amount", True),
        ("false_negatives", "amount", True),
        ("bank_fraud_ranking", "rnk", False),
        ("hourly_rate_vs_overall", "hour_of_day", False),
        ("fraud_by_category", "fraud_pct", False),
        ("behaviour_change_review", "spend_ratio", True),
    ],
)
def test_report_is_sorted(spark, small_dir, name, sorted_by, descending):
    values = column(QUERIES[name](spark, small_dir), sorted_by)
    assert len(values) > 1
    assert values == sorted(values, reverse=descending)
