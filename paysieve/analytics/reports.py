"""The nine standard fraud reports. Strings are compared exactly, and nulls form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.analytics.senders import (
    RFM_SCORE_COLUMNS,
    payment_total_aggs,
    sender_activity,
    sender_totals,
    ntile_profiles,
)
from paysieve.functions.addresses import contains_throwaway, is_all_digits
from paysieve.functions.numbers import from_cents, mean_amount, percentage, share
from paysieve.functions.risk import has_transaction_id
from paysieve.operators.frames import salt_column
from paysieve.operators.lookup import MAX_SALTS, salted_join
from paysieve.operators.ordering import with_rank
from paysieve.session import materialize

# Minimum number of attempts within an hour that triggers a velocity alert.
VELOCITY_ALERT_THRESHOLD = 15


def fraud_summary(payments: DataFrame) -> DataFrame:
    """Return one row of overall counts, fraud rate and amounts; the amounts are null when there is no fraud."""
    return payments.agg(*payment_total_aggs()).select(
        F.col("txn_count").alias("total_transactions"),
        F.col("fraud_count").alias("total_fraud"),
        percentage("fraud_count", "txn_count").alias("fraud_rate_pct"),
        F.when(F.col("fraud_count") > 0, from_cents("fraud_cents")).alias(
            "total_fraud_amount"
        ),
        mean_amount("fraud_cents", "fraud_count").alias("avg_fraud_amount"),
    )


def fraud_by_hour(payments: DataFrame) -> DataFrame:
    """Return the fraud rate for each hour of the day, highest first."""
    hourly_totals = payments.groupBy("hour_of_day").agg(*payment_total_aggs())
    fraud_rate = percentage("fraud_count", "txn_count").alias("fraud_rate_pct")
    hourly_rates = hourly_totals.select(
        "hour_of_day", "txn_count", "fraud_count", fraud_rate
    )
    return hourly_rates.orderBy(F.desc("fraud_rate_pct"), "hour_of_day")


def high_risk_senders(
    payments: DataFrame, top: int = 50, min_percentile: float = 0.95
) -> DataFrame:
    """Return the senders with the largest fraud amounts, ranked against all senders."""
    return high_risk_senders_from_totals(
        materialize(sender_totals(payments).drop("last_txn_ts")), top, min_percentile
    )


def high_risk_senders_from_totals(
    totals: DataFrame, top: int = 50, min_percentile: float = 0.95
) -> DataFrame:
    """Compute :func:`high_risk_senders` from materialized sender totals.

    The percentile is monotonic in the fraud amount, so the top senders are selected first and only they are ranked.
    """
    amount_order = [F.desc("fraud_cents"), F.asc_nulls_last("sender_upi")]
    top_senders = materialize(totals.orderBy(*amount_order).limit(top))

    # Any sender at or above a top sender's amount is in the top set or tied with it, so the window sees at most `top` rows.
    amounts = totals.join(
        F.broadcast(top_senders.select("fraud_cents")), "fraud_cents", "left_semi"
    )
    at_or_above = F.sum("count").over(Window.orderBy(F.desc("fraud_cents")))
    amounts = (
        amounts.groupBy("fraud_cents")
        .count()
        .select("fraud_cents", at_or_above.alias("at_or_above"))
    )

    # With f frauds there are fewer than sqrt(2f) + 1 distinct counts, which bounds this unpartitioned window.
    count_window = Window.orderBy(F.desc("fraud_count"))
    unbounded_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_histogram = totals.groupBy("fraud_count").count()
    ranks = count_histogram.select(
        "fraud_count",
        (F.sum("count").over(count_window) - F.col("count") + 1).alias("fraud_rank"),
        F.sum("count").over(unbounded_window).alias("senders"),
    )

    percentile = share(F.col("senders") - F.col("at_or_above"), F.col("senders") - 1)
    ranked = (
        top_senders.join(amounts, "fraud_cents")
        .join(ranks, "fraud_count")
        .filter(percentile >= min_percentile)
    )
    return (
        ranked.orderBy(*amount_order)
        .limit(top)
        .select(
            "sender_upi",
            "txn_count",
            "fraud_count",
            from_cents("total_cents").alias("total_amount"),
            from_cents("fraud_cents").alias("fraud_amount"),
            percentage("fraud_count", "txn_count").alias("fraud_rate_pct"),
            percentile.alias("fraud_amount_percentile"),
            "fraud_rank",
        )
    )


def daily_totals(payments: DataFrame) -> DataFrame:
    """Count payments and frauds per calendar date. Supports batch and streaming input."""
    return payments.groupBy(F.to_date("txn_ts").alias("txn_date")).agg(
        F.count("*").alias("daily_txns"),
        F.count_if(F.col("is_fraud") == 1).alias("daily_fraud"),
    )


def fraud_trend(daily_counts: DataFrame) -> DataFrame:
    """Add running totals and the rolling fraud rate over the last seven dates that have payments.

    The windows are unpartitioned, but their input is only one row per date.
    """
    cumulative_window = Window.orderBy("txn_date")
    rolling_window = cumulative_window.rowsBetween(-6, Window.currentRow)
    return daily_counts.select(
        "txn_date",
        "daily_txns",
        "daily_fraud",
        percentage(
            F.sum("daily_fraud").over(rolling_window),
            F.sum("daily_txns").over(rolling_window),
        ).alias("rolling_7d_fraud_rate_pct"),
        F.sum("daily_txns").over(cumulative_window).alias("cumulative_txns"),
        F.sum("daily_fraud").over(cumulative_window).alias("cumulative_fraud"),
    ).orderBy("txn_date")


def rolling_fraud_rate(payments: DataFrame) -> DataFrame:
    """Compute the daily fraud trend from payments."""
    return fraud_trend(daily_totals(payments))


def category_bank_heatmap(payments: DataFrame, top: int = 30) -> DataFrame:
    """Return the (category, bank) pairs with the highest fraud rate."""
    pair_totals = payments.groupBy("category", "bank").agg(*payment_total_aggs())
    heatmap = pair_totals.select(
        "category",
        "bank",
        F.col("txn_count").alias("txns"),
        F.col("fraud_count").alias("fraud_txns"),
        percentage("fraud_count", "txn_count").alias("fraud_pct"),
        mean_amount("total_cents", "txn_count").alias("avg_amount"),
    )
    return heatmap.orderBy(
        F.desc("fraud_pct"), F.asc_nulls_last("category"), F.asc_nulls_last("bank")
    ).limit(top)


def rfm_tile_leaders(payments: DataFrame, top: int = 100) -> DataFrame:
    """Return the senders with the highest total RFM score under ntile segmentation."""
    return top_rfm_ntile_senders_from_totals(sender_activity(payments), top)


def top_rfm_ntile_senders_from_totals(totals: DataFrame, top: int = 100) -> DataFrame:
    """Compute :func:`rfm_tile_leaders` from materialized sender totals."""
    profiles = ntile_profiles(totals)
    columns = [
        "sender_upi",
        "recency_days",
        "frequency",
        "monetary",
        *RFM_SCORE_COLUMNS,
        "rfm_total",
        "risk_segment",
    ]
    return (
        profiles.select(columns)
        .orderBy(F.desc("rfm_total"), F.asc_nulls_last("sender_upi"))
        .limit(top)
    )


def detect_anomalies(payments: DataFrame) -> DataFrame:
    """Return one row per payment and matching alert rule, in a single scan. Supports batch and streaming input."""
    rules = {
        "suspicious_upi_pattern": contains_throwaway("sender_upi")
        | is_all_digits("sender_upi"),
        "high_velocity": (F.col("velocity_1hr") >= VELOCITY_ALERT_THRESHOLD)
        & (F.col("is_fraud") == 0),
    }
    reason = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    ).alias("flag_reason")
    exploded = payments.select(
        "transaction_id", "sender_upi", "amount", "txn_ts", "is_fraud", reason
    )
    return exploded.filter(F.col("flag_reason").isNotNull())


def anomaly_flags(payments: DataFrame, top: int = 200) -> DataFrame:
    """Return the rows from :func:`detect_anomalies` with the largest amounts."""
    return (
        detect_anomalies(payments)
        .orderBy(F.desc("amount"), "transaction_id", "flag_reason")
        .limit(top)
    )


def cleared_predictions(predictions: DataFrame) -> DataFrame:
    """Filter to non-fraud predictions that have a transaction ID."""
    return predictions.filter(has_transaction_id() & (F.col("predicted_fraud") == 0))


def false_negatives(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each fraudulent payment to every prediction that classified it as non-fraud, largest amounts first."""
    missed_fraud = salted_join(
        cleared_predictions(predictions),
        payments.filter(F.col("is_fraud") == 1),
        "transaction_id",
    )
    # Salt the sort key so that a payment with many predictions can be split across tasks.
    return missed_fraud.orderBy(
        F.desc("amount"), "transaction_id", salt_column(MAX_SALTS, "scored_at")
    ).select(
        "transaction_id",
        "amount",
        "sender_upi",
        "hour_of_day",
        "velocity_1hr",
        F.col("is_fraud").alias("actual_label"),
        F.col("predicted_fraud").alias("predicted_label"),
        "fraud_probability",
    )


def bank_fraud_ranking(payments: DataFrame) -> DataFrame:
    """Rank all banks by total fraud amount."""
    bank_totals = materialize(payments.groupBy("bank").agg(*payment_total_aggs()))
    return (
        with_rank(bank_totals, "rnk", order_by=-F.col("fraud_cents"))
        .select(
            "bank",
            from_cents("fraud_cents").alias("total_fraud_amount"),
            "fraud_count",
            percentage("fraud_count", "txn_count").alias("fraud_rate_pct"),
            F.col("rnk").cast("int"),
        )
        .orderBy("rnk", "bank")
    )
