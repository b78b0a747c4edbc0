"""Test physical plans for column pruning, predicate pushdown, shuffles and generated code size."""

from __future__ import annotations

import re

import pytest

from paysieve.ml.bundle import ModelBundle
from paysieve.plans import catalog
from paysieve.sources.payment_csv import parse_lines
from paysieve.sources.tables import read_table
from tests.support import largest_generated_method, physical_plan, settings

QUERIES = catalog.queries()

# The JVM does not JIT-compile methods larger than this.
MAX_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, small_dir):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with settings(spark, untruncated_plan_conf):
        yield lambda name: physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("fraud_summary", {"amount", "is_fraud"}),
        ("fraud_by_hour", {"hour_of_day", "is_fraud"}),
        ("rolling_fraud_rate", {"txn_ts", "is_fraud"}),
        ("stratified_split", {"transaction_id", "is_fraud"}),
        ("point_in_time_rfm", {"transaction_id", "txn_ts", "sender_upi", "amount"}),
        (
            "classification_metrics",
            {"transaction_id", "is_fraud", "predicted_fraud", "model_used"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_false_negatives_pushes_down_both_filters(plan_of):
    plan = plan_of("false_negatives")
    assert "EqualTo(is_fraud,1)" in plan
    assert "EqualTo(predicted_fraud,0)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "address_flags",
        "rule_risk_score",
        "risk_bands",
        "stratified_split",
        "feature_matrix",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r"\bExchange |Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["point_in_time_rfm", "sender_velocity", "attempt_risk_signals", "roc_auc"]
)
def test_windows_over_large_inputs_are_partitioned_by_slice(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("_slice" in window for window in windows)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["request_features", "explain_requests", "read_request_files"]
)
def test_json_is_parsed_once_in_jvm_with_python_fallback_for_edge_cases(plan_of, name):
    plan = plan_of(name)
    (python_node,) = (line for line in plan.splitlines() if "EvalPython" in line)
    assert "ArrowEvalPython [restate_unusual(CASE WHEN" in python_node
    # One parse for the raw payloads and one for those normalised by the Python fallback.
    assert plan.count("parseJson") == 2


def test_logistic_scoring_avoids_shuffles_and_udfs(spark, small_dir, model_location):
    scored_df = ModelBundle.load(spark, model_location).score(
        read_table(spark, small_dir, "payments")
    )
    assert not re.search("Exchange|Python|UDF", physical_plan(scored_df))


@pytest.mark.parametrize(
    "name",
    [
        "request_features",
        "read_request_files",
        "correlation_matrix",
        "serving_feature_skew",
        "feature_matrix",
    ],
)
def test_query_codegen_stays_within_jit_limit(spark, small_dir, name):
    assert largest_generated_method(QUERIES[name](spark, small_dir)) <= MAX_METHOD_BYTES


def test_line_parser_and_scorer_codegen_stays_within_jit_limit(
    spark, small_dir, model_location
):
    parsed_df = parse_lines(read_table(spark, small_dir, "payment_lines"))
    scored_df = ModelBundle.load(spark, model_location).score(
        read_table(spark, small_dir, "payments")
    )
    assert (
        max(map(largest_generated_method, (parsed_df, scored_df))) <= MAX_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "name", ["monthly_missed_fraud", "sender_prior_fraud", "correlation_matrix"]
)
def test_hash_aggregations_avoid_sort_aggregate_and_window(plan_of, name):
    assert not re.search("SortAggregate|Window", plan_of(name))
