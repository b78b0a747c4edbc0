"""Investigation reports for fraud analysts: review queues, sender behaviour changes, mule accounts and fraud rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.senders import (
    payment_total_aggs,
    quartile_profiles,
    rfm_segments,
    sender_totals,
)
from paysieve.functions.addresses import is_all_digits, starts_as_throwaway
from paysieve.functions.numbers import to_cents, from_cents, total
from paysieve.functions.risk import HIGH_RISK_THRESHOLD, explanation, has_transaction_id
from paysieve.operators.components import connected_components
from paysieve.operators.lookup import join_lookup
from paysieve.operators.ordering import with_rank, with_row_number
from paysieve.session import run_concurrently, materialize

RECENT_DAYS = 30
BASELINE_DAYS = 90


def _is_non_empty(col_name: str) -> Column:
    return F.col(col_name) != ""


def review_queue(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build a review queue per bank of payments that any model ever rated HIGH, highest priority first."""
    top_scores = (
        predictions.filter(
            has_transaction_id() & (F.col("fraud_probability") >= HIGH_RISK_THRESHOLD)
        )
        .groupBy("transaction_id")
        .agg(F.max("fraud_probability").alias("top_probability"))
    )
    high_risk_payments = payments.join(top_scores, "transaction_id").select(
        "transaction_id",
        "bank",
        "sender_upi",
        "top_probability",
        "amount",
        explanation().alias("explanation"),
    )
    priority_order = [-F.col("top_probability"), -F.col("amount"), "transaction_id"]
    queue, segments = run_concurrently(
        payments.sparkSession,
        [
            lambda: with_row_number(
                materialize(high_risk_payments),
                "queue_no",
                group_by=["bank"],
                order_by=priority_order,
            ),
            lambda: rfm_segments(payments).select("sender_upi", "risk_segment"),
        ],
    )
    return join_lookup(queue, segments, "sender_upi").select(
        "transaction_id",
        "bank",
        "queue_no",
        "top_probability",
        "amount",
        "risk_segment",
        "explanation",
    )


def behaviour_change_review(payments: DataFrame) -> DataFrame:
    """Find High-segment senders whose payment count and spend in the last 30 days match or exceed the prior 90 days."""
    txn_day = F.unix_date(F.to_date("txn_ts"))
    age_days = F.lit(payments.agg(F.max(txn_day)).first()[0]).cast("int") - txn_day
    period_filters = {
        "recent": age_days < RECENT_DAYS,
        "baseline": age_days.between(RECENT_DAYS, RECENT_DAYS + BASELINE_DAYS - 1),
    }
    totals = sender_totals(
        payments,
        *(
            F.count_if(in_period).alias(f"{name}_count")
            for name, in_period in period_filters.items()
        ),
        *(
            total(F.when(in_period, to_cents("amount"))).alias(f"{name}_cents")
            for name, in_period in period_filters.items()
        ),
    )
    flagged_senders = quartile_profiles(
        materialize(totals.drop("fraud_count", "fraud_cents"))
    ).filter(
        "risk_segment = 'High' AND baseline_count BETWEEN 1 AND recent_count AND recent_cents >= baseline_cents"
    )
    return flagged_senders.select(
        "sender_upi",
        "recent_count",
        "baseline_count",
        from_cents("recent_cents").alias("recent_amount"),
        from_cents("baseline_cents").alias("baseline_amount"),
        F.try_divide(
            BASELINE_DAYS / RECENT_DAYS * F.col("recent_cents"), "baseline_cents"
        ).alias("spend_ratio"),
    ).orderBy(F.desc("spend_ratio"), "sender_upi")


def receiver_fraud_exposure(payments: DataFrame) -> DataFrame:
    """Rank the receivers of fraudulent payments by total fraud amount."""
    is_suspicious_sender = starts_as_throwaway("sender_upi") | is_all_digits(
        "sender_upi"
    )
    receiver_totals = (
        payments.filter(_is_non_empty("receiver_upi"))
        .groupBy("receiver_upi")
        .agg(
            *payment_total_aggs(),
            F.count_distinct(F.when(F.col("is_fraud") == 1, F.col("sender_upi"))).alias(
                "fraud_senders"
            ),
            F.count_if(is_suspicious_sender).alias("flagged_count"),
        )
    )
    fraud_receivers = materialize(
        receiver_totals.filter("fraud_count > 0").drop("total_cents")
    )
    return with_rank(
        fraud_receivers, "fraud_amount_rank", order_by=-F.col("fraud_cents")
    ).select(
        "receiver_upi",
        "txn_count",
        "fraud_count",
        "fraud_senders",
        "flagged_count",
        from_cents("fraud_cents").alias("fraud_amount"),
        "fraud_amount_rank",
    )


def fraud_rings(payments: DataFrame) -> DataFrame:
    """Assign each address in the fraud payment graph to its ring (connected component), with totals per ring."""
    fraud_payments = payments.filter(
        (F.col("is_fraud") == 1)
        & _is_non_empty("sender_upi")
        & _is_non_empty("receiver_upi")
    )
    edges = materialize(
        fraud_payments.groupBy("sender_upi", "receiver_upi").agg(
            F.count("*").alias("payments"), F.sum(to_cents("amount")).alias("paid")
        )
    )
    components = connected_components(
        edges, "sender_upi", "receiver_upi"
    ).withColumnRenamed("node", "address")

    # Attribute each payment to its sender only, to avoid double counting within a ring.
    endpoints = edges.selectExpr(
        "stack(2, sender_upi, payments, paid, receiver_upi, 0L, 0L) AS (address, payments, paid)"
    )
    address_totals = endpoints.groupBy("address").agg(
        F.sum("payments").alias("payments"), F.sum("paid").alias("paid")
    )
    members = materialize(
        address_totals.join(components, "address", "left").withColumn(
            "ring_id", F.coalesce("root", "address")
        )
    )
    ring_totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("payments").alias("ring_payments"),
        from_cents(F.sum("paid")).alias("ring_amount"),
    )
    return join_lookup(
        members.select("address", "ring_id"), ring_totals, "ring_id"
    ).select("address", *ring_totals.columns)
