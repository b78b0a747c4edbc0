"""Publish the standard reports and exploratory analyses, each as a separate table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.analytics import exploration, reports
from paysieve.analytics.senders import quartile_profiles, sender_activity, sender_totals
from paysieve.functions.numbers import total
from paysieve.operators.frames import union_all
from paysieve.session import run_concurrently, materialize, memoize
from paysieve.sources.store import Table


class ReportSpec(NamedTuple):
    """The function that computes a report and the column to sum for its control total."""

    compute: Callable[[], DataFrame]
    control: str


def publish_reports(
    payments: DataFrame, predictions: DataFrame, location: str, only: Sequence[str] = ()
) -> DataFrame:
    """Publish all nine reports, or those listed in ``only``, and return ``report, row_count, control_total``.

    A DataFrame keeps the file listing it was created with, so all reports read the same snapshot of the inputs.
    The two sender reports share one aggregation, which is the only large shuffle of the ledger.
    """
    get_sender_totals = memoize(lambda: materialize(sender_totals(payments)))
    available = {
        "fraud_summary": ReportSpec(
            partial(reports.fraud_summary, payments), "total_fraud"
        ),
        "fraud_by_hour": ReportSpec(
            partial(reports.fraud_by_hour, payments), "fraud_count"
        ),
        "high_risk_senders": ReportSpec(
            lambda: reports.high_risk_senders_from_totals(get_sender_totals()),
            "fraud_count",
        ),
        "rolling_fraud_rate": ReportSpec(
            partial(reports.rolling_fraud_rate, payments), "daily_fraud"
        ),
        "category_bank_heatmap": ReportSpec(
            partial(reports.category_bank_heatmap, payments), "fraud_txns"
        ),
        "rfm_tile_leaders": ReportSpec(
            lambda: reports.top_rfm_ntile_senders_from_totals(get_sender_totals()),
            "frequency",
        ),
        "anomaly_flags": ReportSpec(
            partial(reports.anomaly_flags, payments), "is_fraud"
        ),
        "false_negatives": ReportSpec(
            partial(reports.false_negatives, payments, predictions), "actual_label"
        ),
        "bank_fraud_ranking": ReportSpec(
            partial(reports.bank_fraud_ranking, payments), "fraud_count"
        ),
    }
    if unknown := sorted(set(only) - set(available)):
        raise ValueError(f"Unknown reports {unknown}; choose from {list(available)}.")
    selected = {name: available[name] for name in only or available}
    return _publish_tables(payments.sparkSession, selected, location).withColumnRenamed(
        "name", "report"
    )


def publish_exploration(payments: DataFrame, location: str) -> DataFrame:
    """Publish the eight tables behind the exploratory charts and return ``section, row_count, control_total``."""
    profiles = quartile_profiles(sender_activity(payments))
    sections = {
        "preview": ReportSpec(partial(exploration.preview, payments), "amount"),
        "class_balance": ReportSpec(
            partial(exploration.class_balance, payments), "txn_count"
        ),
        "amount_histogram": ReportSpec(
            partial(exploration.amount_histogram, payments), "txn_count"
        ),
        "hourly_rate_vs_overall": ReportSpec(
            partial(exploration.hourly_rate_vs_overall, payments), "fraud_pct"
        ),
        "fraud_by_category": ReportSpec(
            partial(exploration.fraud_by_category, payments), "fraud_pct"
        ),
        "correlation_matrix": ReportSpec(
            partial(exploration.correlation_matrix, payments), "correlation"
        ),
        "rfm_describe": ReportSpec(partial(exploration.rfm_describe, profiles), "mean"),
        "rfm_histograms": ReportSpec(
            partial(exploration.rfm_histograms, profiles), "sender_count"
        ),
    }
    return _publish_tables(payments.sparkSession, sections, location).withColumnRenamed(
        "name", "section"
    )


def _publish_tables(
    spark: SparkSession, specs: Mapping[str, ReportSpec], location: str
) -> DataFrame:
    """Write the tables concurrently, then read each back to compute its row count and control total."""

    def publish_table(name: str, spec: ReportSpec) -> DataFrame:
        table = Table(spark, f"{location}/{name}")
        table.replace(spec.compute())
        return table.read().agg(
            F.lit(name).alias("name"),
            F.count("*").alias("row_count"),
            total(spec.control).alias("control_total"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(publish_table, *entry) for entry in specs.items()]
        )
    )
