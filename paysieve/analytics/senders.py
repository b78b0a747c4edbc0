"""Sender totals, and two methods of segmenting senders by recency, frequency and monetary value (RFM).

The *quartile* method feeds the models: it bins each metric by its quartile edges, so equal values get equal
scores. The *ntile* method feeds the report: it splits the ordered senders into four equal-sized buckets.
Both start from :func:`sender_totals`, which is pre-aggregated and therefore unaffected by sender skew.
They scan the totals several times, so materialize the totals first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.numbers import to_cents, flag, from_cents, total
from paysieve.functions.times import to_micros, whole_days
from paysieve.operators.ordering import nulls_last, select_by_row_number
from paysieve.operators.quantiles import OrderStatistics
from paysieve.session import materialize

QUARTILE_LEVELS = [Fraction(quartile, 4) for quartile in range(5)]

# Segment labels indexed by segment code, the minimum RFM totals for Medium and High, and the score
# assigned to every sender when a metric has duplicate quartile edges.
SEGMENTS = ("Low", "Medium", "High")
MEDIUM_SEGMENT_MIN_SCORE = 6
HIGH_SEGMENT_MIN_SCORE = 10
FALLBACK_SCORE = 2

ACTIVITY_COLUMNS = ("sender_upi", "txn_count", "total_cents", "last_txn_ts")
RFM_SCORE_COLUMNS = ("r_score", "f_score", "m_score")


def payment_total_aggs() -> list[Column]:
    """Return aggregates for the count and the amount in cents of all payments and of fraudulent payments."""
    is_fraud = F.col("is_fraud") == 1
    return [
        F.count("*").alias("txn_count"),
        F.count_if(is_fraud).alias("fraud_count"),
        total(to_cents("amount")).alias("total_cents"),
        total(F.when(is_fraud, to_cents("amount"))).alias("fraud_cents"),
    ]


def sender_totals(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`payment_total_aggs`, ``last_txn_ts`` and ``extra_aggs`` per sender; nulls form one group."""
    return payments.groupBy("sender_upi").agg(
        *payment_total_aggs(), F.max("txn_ts").alias("last_txn_ts"), *extra_aggs
    )


def sender_activity(payments: DataFrame) -> DataFrame:
    """Materialize the :func:`sender_totals` columns needed for segmentation; the fraud label is not read."""
    return materialize(sender_totals(payments).select(*ACTIVITY_COLUMNS))


def segment_code(rfm_total_col: str) -> Column:
    """Encode an RFM total as 0 (Low), 1 (Medium) or 2 (High)."""
    return flag(F.col(rfm_total_col) >= MEDIUM_SEGMENT_MIN_SCORE) + flag(
        F.col(rfm_total_col) >= HIGH_SEGMENT_MIN_SCORE
    )


def _with_segment(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    with_total = scored.withColumn("rfm_total", F.expr(" + ".join(RFM_SCORE_COLUMNS)))
    return with_total.withColumn(
        "risk_segment", F.get(F.lit(list(labels)), segment_code("rfm_total"))
    )


def with_rfm_metrics(totals: DataFrame) -> DataFrame:
    """Drop the null sender and add ``recency``, ``frequency`` and ``monetary`` to the sender totals.

    Recency is 1 plus the number of whole days between the sender's last payment and the latest payment overall.
    """
    latest_micros = totals.agg(to_micros(F.max("last_txn_ts"))).first()[0]
    return totals.filter(F.col("sender_upi").isNotNull()).withColumns(
        {
            "recency": whole_days(
                F.lit(latest_micros).cast("long") - to_micros("last_txn_ts")
            )
            + 1,
            "frequency": F.col("txn_count"),
            "monetary": from_cents("total_cents"),
        }
    )


def with_quartile_scores(
    metrics_df: DataFrame, edges: dict[str, list[Fraction]]
) -> DataFrame:
    """Add the RFM scores, their total and the segment, given five quartile edges for each integer metric."""

    def score_metric(metric: str, descending: bool = False) -> Column:
        metric_edges = edges.get(metric, [])
        if len(set(metric_edges)) < len(QUARTILE_LEVELS):
            return F.lit(FALLBACK_SCORE)
        bin_index = sum(
            flag(F.col(metric) > math.floor(edge)) for edge in metric_edges[1:-1]
        )
        return 4 - bin_index if descending else 1 + bin_index

    scores = [
        score_metric("recency", descending=True),
        score_metric("frequency"),
        score_metric("total_cents"),
    ]
    return _with_segment(
        metrics_df.withColumns(dict(zip(RFM_SCORE_COLUMNS, scores))), SEGMENTS
    )


def quartile_profiles(totals: DataFrame) -> DataFrame:
    """Segment the non-null senders by exact quartile edges, keeping the columns of ``totals``."""
    metrics_df = with_rfm_metrics(totals)
    edges = OrderStatistics(
        metrics_df, ["recency", "frequency", "total_cents"]
    ).quantiles(QUARTILE_LEVELS)
    return with_quartile_scores(metrics_df, edges)


def _select_profile_columns(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "sender_upi",
        "recency",
        "frequency",
        "monetary",
        *RFM_SCORE_COLUMNS,
        "rfm_total",
        "risk_segment",
    )


def rfm_segments(payments: DataFrame) -> DataFrame:
    """Return the RFM metrics, quartile scores and segment for each non-null sender."""
    return _select_profile_columns(quartile_profiles(sender_activity(payments)))


def approx_rfm_segments(
    payments: DataFrame, accuracy: int = 10_000
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Compute :func:`rfm_segments` with inner edges approximated in one pass; return the segments and the edges.

    The relative rank error of each edge is at most ``1 / accuracy``.
    """
    metrics_df = with_rfm_metrics(sender_activity(payments))
    edges_row = metrics_df.selectExpr(
        *(
            f"concat(array(min({metric})), percentile_approx({metric}, array(0.25, 0.5, 0.75), {accuracy}),"
            f" array(max({metric}))) AS {metric}"
            for metric in ("recency", "frequency", "total_cents")
        )
    ).first()
    edges = {metric: values or [] for metric, values in edges_row.asDict().items()}
    reported_edges = {
        "recency": edges["recency"],
        "frequency": edges["frequency"],
        "monetary": [edge / 100 for edge in edges["total_cents"]],
    }
    return (
        _select_profile_columns(with_quartile_scores(metrics_df, edges)),
        reported_edges,
    )


def ntile_profiles(totals: DataFrame) -> DataFrame:
    """Segment all senders using four equal-sized buckets per metric, keeping the columns of ``totals``.

    Ties are broken by address, nulls last. To avoid a global sort, only the nine boundary rows (three for each
    of the three metrics) are collected, and every sender is then scored by comparison with them.
    """
    last_txn_day = F.unix_date(F.to_date("last_txn_ts"))
    num_senders, latest_day = totals.agg(F.count("*"), F.max(last_txn_day)).first()
    metrics_df = totals.withColumns(
        {
            "recency_days": F.lit(latest_day).cast("int") - last_txn_day,
            "frequency": F.col("txn_count"),
            "monetary": from_cents("total_cents"),
        }
    )
    sort_keys = dict(
        zip(
            RFM_SCORE_COLUMNS,
            [last_txn_day.cast("long"), F.col("txn_count"), F.col("total_cents")],
        )
    )

    unpivoted = metrics_df.unpivot(
        "sender_upi",
        [key.alias(name) for name, key in sort_keys.items()],
        "score",
        "value",
    )
    boundary_row_numbers = [
        bucket * (num_senders // 4) + min(bucket, num_senders % 4)
        for bucket in (1, 2, 3)
    ]
    boundaries = select_by_row_number(
        unpivoted,
        boundary_row_numbers,
        group_by=["score"],
        order_by=["value", *nulls_last("sender_upi")],
    )

    scores = dict.fromkeys(RFM_SCORE_COLUMNS, F.lit(1))
    sender = F.col("sender_upi")
    for boundary in boundaries.collect():
        after_boundary = sort_keys[boundary.score] > boundary.value
        if boundary.sender_upi is not None:
            after_boundary |= (sort_keys[boundary.score] == boundary.value) & (
                sender.isNull() | (sender > boundary.sender_upi)
            )
        scores[boundary.score] += flag(after_boundary)
    return _with_segment(
        metrics_df.withColumns(scores), [f"{segment} Risk" for segment in SEGMENTS]
    )


def rfm_method_agreement(payments: DataFrame) -> DataFrame:
    """Return each non-null sender's RFM total and segment under both methods, and whether the segments match."""
    ntile_df = ntile_profiles(sender_activity(payments)).select(
        *ACTIVITY_COLUMNS,
        F.col("rfm_total").alias("tile_total"),
        F.col("risk_segment").alias("tile_segment"),
    )
    return quartile_profiles(ntile_df).select(
        "sender_upi",
        "tile_total",
        "tile_segment",
        F.col("rfm_total").alias("quartile_total"),
        F.col("risk_segment").alias("quartile_segment"),
        (segment_code("tile_total") == segment_code("rfm_total")).alias("same_segment"),
    )
