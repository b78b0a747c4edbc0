"""Tests that approximate and iterative results stay within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paysieve.analytics.evaluation import approx_monthly_auc
from paysieve.analytics.exploration import correlation_matrix
from paysieve.ml.calibration import fit_sigmoid, platt_scaling
from paysieve.plans import evaluation, exploration, senders
from tests.support import to_pandas, auc, expected_result

parametrize_ledgers = pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])


def is_near_quantile(estimate, values, quantile, rank_error):
    sorted_values = np.sort(values)
    last_idx = len(values) - 1
    lower_idx = math.floor(last_idx * (quantile - rank_error))
    upper_idx = math.ceil(last_idx * (quantile + rank_error))
    return sorted_values[lower_idx] <= estimate <= sorted_values[upper_idx]


@parametrize_ledgers
def test_approx_quartile_edges_are_within_rank_error(spark, request, tables, caplog):
    caplog.set_level("INFO", "paysieve")
    data_dir = request.getfixturevalue(tables)
    profiles = (
        to_pandas(senders.approx_rfm_segments(spark, data_dir))
        .set_index("sender_upi")
        .sort_index()
    )
    (edges_by_metric,) = (
        record.args
        for record in caplog.records
        if record.msg.startswith("Quartile edges")
    )
    exact = (
        expected_result(data_dir, "rfm_segments")
        .to_pandas()
        .set_index("sender_upi")
        .sort_index()
    )
    for metric, edges in edges_by_metric.items():
        values = exact[metric]
        assert profiles[metric].equals(values)
        assert (edges[0], edges[4]) == (values.min(), values.max())
        assert all(
            is_near_quantile(edges[quartile], values, quartile / 4, 0.001)
            for quartile in (1, 2, 3)
        )
        bin_indices = np.searchsorted(edges[1:4], values)
        scores = (
            2
            if len(set(edges)) < 5
            else 4 - bin_indices if metric == "recency" else 1 + bin_indices
        )
        assert (profiles[f"{metric[0]}_score"] == scores).all()


@parametrize_ledgers
def test_approx_bank_month_profile_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = {
        tuple(row[:3]): row
        for row in exploration.approx_bank_month_profile(spark, data_dir).collect()
    }
    ledger = expected_result(data_dir, "payments_in_cents").to_pandas()
    groups = ledger.groupby(
        [ledger.txn_ts.dt.to_period("M").dt.start_time.dt.date, "bank", "is_fraud"],
        dropna=False,
    )
    assert len(profile) == groups.ngroups
    for (month, _, label), group in groups:
        actual = profile[month, group.bank.iloc[0], label]
        assert actual.txn_count == len(group)
        assert actual.sender_count == pytest.approx(
            group.sender_upi.nunique(), rel=0.03
        )
        assert actual.receiver_count == pytest.approx(
            group.receiver_upi.nunique(), rel=0.03
        )
        for percentile in (50, 95, 99):
            assert is_near_quantile(
                actual[f"amount_p{percentile}"], group.amount, percentile / 100, 0.005
            )


@parametrize_ledgers
def test_approx_monthly_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = {
        tuple(row[:2]): row
        for row in evaluation.approx_monthly_auc(spark, data_dir).collect()
    }
    labelled_pdf = (
        expected_result(data_dir, "labelled_predictions")
        .to_pandas()
        .dropna(subset="fraud_probability")
    )
    groups = labelled_pdf.groupby(["model_used", "month_start"])
    assert len(actual) == groups.ngroups
    for key, group in groups:
        assert (actual[key].positives, actual[key].negatives) == (
            group.is_fraud.sum(),
            (1 - group.is_fraud).sum(),
        )
        exact = (
            auc(group.is_fraud, group.fraud_probability)
            if group.is_fraud.nunique() == 2
            else None
        )
        assert actual[key].roc_auc == pytest.approx(exact, abs=0.004)


def test_approx_monthly_auc_is_exact_when_all_scores_share_a_bin(spark):
    scored_df = spark.range(200).selectExpr(
        "'SVM' AS model_used",
        "TIMESTAMP_NTZ '2025-05-05' AS txn_ts",
        "int(id >= 150) AS is_fraud",
        "id * 1e-12D AS fraud_probability",
    )
    assert [row.roc_auc for row in approx_monthly_auc(scored_df).collect()] == [1.0]


def assert_platt_optimal(fit, labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack(
        [(scores - scores.mean()) / scores.std(), np.ones(len(scores))]
    )

    def log_loss(logits):
        return (np.logaddexp(0, logits) - targets * logits).mean()

    coefs = np.zeros(2)
    for _ in range(300):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        coefs -= (
            np.linalg.solve(
                (design.T * (probs * (1 - probs))) @ design,
                design.T @ (probs - targets),
            )
            / 4
        )
    assert (fit.positives, fit.negatives) == (positives, negatives)
    assert fit.log_loss == pytest.approx(
        log_loss(fit.slope * scores + fit.intercept), rel=1e-7
    )
    assert fit.log_loss == pytest.approx(log_loss(design @ coefs), rel=1e-6)


@parametrize_ledgers
def test_calibration_converges_to_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits = {
        row.model_used: row
        for row in evaluation.calibrate_scores(spark, data_dir).collect()
    }
    labelled_pdf = (
        expected_result(data_dir, "labelled_predictions")
        .to_pandas()
        .dropna(subset="fraud_probability")
    )
    assert set(fits) == set(labelled_pdf.model_used)
    for model, group in labelled_pdf.groupby("model_used"):
        assert_platt_optimal(
            fits[model], group.is_fraud.to_numpy(), group.fraud_probability.to_numpy()
        )


def test_calibration_fits_edge_cases_and_skips_degenerate_models(spark):
    scored_df = spark.range(2000).selectExpr("""stack(5,
            'separated', int(id >= 1990), id / 2000,
            'inverted', int(id % 7 = 0 AND id < 900), id / 2000,
            'crowded', int(id > 1500 + 400 * sin(id)), IF(id = 1999, 1, 0.5D + id * 1e-9D),
            'one class', 0, id / 2000,
            'one score', int(id % 2), 0.5D
        ) AS (model_used, is_fraud, fraud_probability)""")
    fits = platt_scaling(scored_df).collect()
    scored_pdf = to_pandas(scored_df).set_index("model_used")
    assert sorted(fit.model_used for fit in fits) == [
        "crowded",
        "inverted",
        "separated",
    ]
    for fit in fits:
        model_pdf = scored_pdf.loc[fit.model_used]
        assert_platt_optimal(
            fit, model_pdf.is_fraud.to_numpy(), model_pdf.fraud_probability.to_numpy()
        )


@pytest.mark.parametrize("label", ["id >= 1990", "id > 1500 + 400 * sin(id)"])
def test_fit_sigmoid_matches_grouped_platt_scaling(spark, label):
    scored_df = spark.range(2000).selectExpr(
        "'SVM' AS model_used", f"int({label}) AS is_fraud", "id / 500 - 2 AS margin"
    )
    grouped_fit = platt_scaling(scored_df, score="margin").first()
    single_fit = fit_sigmoid(
        scored_df, "margin", grouped_fit.positives, grouped_fit.negatives
    )
    assert single_fit == pytest.approx(
        (grouped_fit.slope, grouped_fit.intercept), rel=1e-3
    )


def test_correlation_is_numerically_stable_for_large_nearly_equal_values(spark):
    df = spark.range(5000).selectExpr(
        "1e9D + id % 7 / 64 AS large",
        "IF(id % 5 = 0, NULL, id % 7 + id % 3) AS gappy",
        "IF(id % 5 = 0, 3.3D, 0.1D) AS constant_beside_gappy",
    )
    actual = to_pandas(correlation_matrix(df, tuple(df.columns)))
    expected = to_pandas(df).assign(large=lambda pdf: pdf.large - 1e9).corr()
    matrix = actual.pivot(index="column_x", columns="column_y", values="correlation")
    np.testing.assert_allclose(matrix.loc[df.columns, df.columns], expected, atol=1e-9)
    assert np.isnan(matrix.gappy["constant_beside_gappy"])
