"""Label maturity: how each month's known fraud accumulates as delayed labels arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import to_cents, from_cents, percentage
from paysieve.functions.times import to_micros, period_start, whole_days


def label_maturity(payments: DataFrame, label_events: DataFrame) -> DataFrame:
    """Compute cumulative labelled payments, frauds and fraud amount, plus pending payments, by month and delay in days.

    Once ``fraud_known_share`` approaches 1, a month's fraud rate is reliable and its payments can be used for
    training. A payment's delay is the time to its first label event, clamped at 0. Unlabelled payments stay pending.
    """
    first_labels = label_events.groupBy("transaction_id").agg(
        F.min("labelled_at").alias("labelled_at")
    )
    delay_micros = to_micros("labelled_at") - to_micros("txn_ts")
    delay_days = (
        F.when(delay_micros < 0, 0)
        .otherwise(whole_days(delay_micros))
        .cast("int")
        .alias("delay_days")
    )
    totals_by_delay = (
        payments.join(first_labels, "transaction_id", "left")
        .groupBy(period_start("txn_ts", "month").alias("month_start"), delay_days)
        .agg(
            F.count("*").alias("payments"),
            F.sum("is_fraud").alias("frauds"),
            F.sum(F.col("is_fraud") * to_cents("amount")).alias("fraud_cents"),
        )
    )
    # Each month now has one row per delay, so the window partitions are small.
    month_window = Window.partitionBy("month_start")
    cumulative_window = month_window.orderBy(F.asc_nulls_last("delay_days"))
    cumulative = totals_by_delay.withColumns(
        {
            "known_count": F.sum("payments").over(cumulative_window),
            "known_fraud": F.sum("frauds").over(cumulative_window),
            "known_cents": F.sum("fraud_cents").over(cumulative_window),
            "all_payments": F.sum("payments").over(month_window),
            "reported_fraud": F.sum(
                F.when(F.col("delay_days").isNotNull(), F.col("frauds"))
            ).over(month_window),
        }
    )
    return cumulative.filter(F.col("delay_days").isNotNull()).select(
        "month_start",
        "delay_days",
        "known_count",
        "known_fraud",
        from_cents("known_cents").alias("known_fraud_amount"),
        F.expr("all_payments - known_count AS pending_count"),
        percentage("known_fraud", "known_count").alias("fraud_rate_pct"),
        F.try_divide("known_fraud", "reported_fraud").alias("fraud_known_share"),
    )
