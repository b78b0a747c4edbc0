"""Aggregations for exploratory charts, computed over all payments without sampling."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.analytics.senders import (
    QUARTILE_LEVELS,
    payment_total_aggs,
    quartile_profiles,
    sender_totals,
)
from paysieve.functions.numbers import flag, from_cents, percentage, share
from paysieve.functions.risk import explanation_rules
from paysieve.functions.times import period_start
from paysieve.functions.vectors import array_from_sql, double_literal
from paysieve.operators.frames import with_columns_computed_once
from paysieve.operators.histogram import histogram
from paysieve.operators.quantiles import OrderStatistics
from paysieve.session import materialize

CORRELATED_COLUMNS = (
    "amount",
    "hour_of_day",
    "velocity_1hr",
    "failure_count_24hr",
    "new_device",
    "location_mismatch",
    "prior_fraud_flag",
    "is_fraud",
)

# Maps each profile metric to (integer column that stores it exactly, scale factor of that column).
RFM_PROFILE_METRICS = {
    "recency": ("recency", 1),
    "frequency": ("frequency", 1),
    "monetary": ("total_cents", 100),
    "rfm_total": ("rfm_total", 1),
}


def preview(payments: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` payments, ordered by transaction id."""
    return payments.orderBy("transaction_id").limit(rows)


def class_balance(payments: DataFrame) -> DataFrame:
    """Compute each class's row count, share and balanced class weight."""
    class_counts = payments.groupBy("is_fraud").agg(F.count("*").alias("txn_count"))
    global_window = Window.partitionBy()
    total_count = F.sum("txn_count").over(global_window)
    class_count = F.col("txn_count")
    return class_counts.select(
        "is_fraud",
        F.when(F.col("is_fraud") == 1, "Fraud").otherwise("Legit").alias("class_name"),
        "txn_count",
        (class_count / total_count).alias("class_share"),
        (total_count / (F.count("*").over(global_window) * class_count)).alias(
            "class_weight"
        ),
    ).orderBy("is_fraud")


def amount_histogram(payments: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a histogram of ``ln(1 + amount)`` per class, binned over that class's own range."""
    log_amounts = payments.select("is_fraud", F.log1p("amount").alias("log_amount"))
    return histogram(log_amounts, "is_fraud", "log_amount", bins).withColumnRenamed(
        "count", "txn_count"
    )


def hourly_rate_vs_overall(payments: DataFrame) -> DataFrame:
    """Compare each hour's fraud percentage with the overall fraud percentage."""
    hourly_totals = payments.groupBy("hour_of_day").agg(*payment_total_aggs())
    global_window = Window.partitionBy()
    return hourly_totals.select(
        "hour_of_day",
        (100 * F.col("fraud_count") / F.col("txn_count")).alias("fraud_pct"),
        (
            100
            * F.sum("fraud_count").over(global_window)
            / F.sum("txn_count").over(global_window)
        ).alias("overall_fraud_pct"),
    ).orderBy("hour_of_day")


def fraud_by_category(payments: DataFrame) -> DataFrame:
    """Compute the fraud percentage of each non-null category, in ascending order."""
    category_totals = (
        payments.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(*payment_total_aggs())
    )
    fraud_pct = (100 * F.col("fraud_count") / F.col("txn_count")).alias("fraud_pct")
    return category_totals.select("category", "txn_count", fraud_pct).orderBy(
        "fraud_pct", "category"
    )


def _aggregate_by_null_pattern(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Group by null pattern and compute the row count and the columns' sums, minima, maxima and cross-products.

    Values are shifted by those of a reference row to avoid precision loss when they are large and nearly equal.
    """
    offsets = rows.select(*columns).fillna(0).first() or [0] * len(columns)
    shifted = rows.selectExpr(
        *(
            f"{name} - {double_literal(offset)} AS {name}"
            for name, offset in zip(columns, offsets)
        )
    )
    null_pattern = F.expr(
        " + ".join(f"IF({name} IS NULL, {1 << i}, 0)" for i, name in enumerate(columns))
    )
    return shifted.groupBy(null_pattern).agg(
        F.count("*").alias("rows"),
        *(
            array_from_sql(f"{agg_func}({name})" for name in columns).alias(
                f"{agg_func}s"
            )
            for agg_func in ("sum", "min", "max")
        ),
        F.array(
            *(
                array_from_sql(f"sum({min(x, y)} * {max(x, y)})" for y in columns)
                for x in columns
            )
        ).alias("products"),
    )


def correlation_matrix(
    payments: DataFrame, columns: tuple[str, ...] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, with pairwise deletion of nulls.

    Payments are aggregated once by null pattern, and each pair combines the patterns in which both columns are
    non-null. A pair with a constant column yields null, whereas Spark's ``corr`` would raise.
    """

    def co_moment_sql(left: str, right: str) -> str:
        return f"(sum(products[{left}][{right}]) - sum(sums[{left}]) * sum(sums[{right}]) / sum(rows))"

    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    both_non_constant = "min(mins[x]) < max(maxs[x]) AND min(mins[y]) < max(maxs[y])"
    pearson_sql = f"try_divide({co_moment_sql('x', 'y')}, sqrt({co_moment_sql('x', 'x')} * {co_moment_sql('y', 'y')}))"
    upper_triangle = (
        _aggregate_by_null_pattern(payments, columns)
        .select(
            "*",
            F.inline(
                array_from_sql(f"struct({x} AS x, {y} AS y)" for x, y in index_pairs)
            ),
        )
        .filter("sums[x] IS NOT NULL AND sums[y] IS NOT NULL")
        .groupBy("x", "y")
        .agg(
            F.sum("rows").alias("pair_count"),
            F.expr(f"IF({both_non_constant}, {pearson_sql}, NULL) AS correlation"),
        )
    )
    cells = array_from_sql(
        f"struct({x} AS x, {y} AS y, '{columns[row]}' AS column_x, '{columns[column]}' AS column_y)"
        for x, y in index_pairs
        for row, column in sorted({(x, y), (y, x)})
    )
    matrix = payments.sparkSession.tvf.inline(cells).join(
        upper_triangle, ["x", "y"], "left"
    )
    return matrix.selectExpr(
        "column_x",
        "column_y",
        "zeroifnull(pair_count) AS pair_count",
        "IF(column_x = column_y OR abs(correlation) > 1, sign(correlation), correlation) AS correlation",
    )


def rfm_describe(profiles: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each RFM profile metric."""
    quartiles = OrderStatistics(
        profiles, [source_col for source_col, _ in RFM_PROFILE_METRICS.values()]
    ).quantiles(QUARTILE_LEVELS)
    summary_structs = []
    for metric, (source_col, scale) in RFM_PROFILE_METRICS.items():
        quantile_values = (
            [float(value / scale) for value in quartiles[source_col]]
            if quartiles
            else [None] * len(QUARTILE_LEVELS)
        )
        named_quantiles = zip(
            ["min_value", "p25", "p50", "p75", "max_value"], quantile_values
        )
        summary_structs.append(
            F.struct(
                F.lit(metric).alias("measure"),
                F.count("*").alias("sender_count"),
                (F.avg(source_col) / scale).alias("mean"),
                (F.stddev_samp(source_col) / scale).alias("std"),
                *(
                    F.lit(value).cast("double").alias(name)
                    for name, value in named_quantiles
                ),
            )
        )
    return profiles.agg(F.array(*summary_structs).alias("rows")).select(
        F.inline("rows")
    )


def rfm_histograms(profiles: DataFrame, bins: int = 40) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value from sender profiles that contain those metrics."""
    unpivoted = profiles.unpivot(
        [],
        ["recency", "frequency", F.col("total_cents").alias("monetary")],
        "measure",
        "value",
    )
    scale = F.when(F.col("measure") == "monetary", 100).otherwise(1)
    return histogram(unpivoted, "measure", "value", bins, scale).withColumnRenamed(
        "count", "sender_count"
    )


def fraud_by_rfm_segment(payments: DataFrame) -> DataFrame:
    """Aggregate fraud by sender segment, rolling up sender totals to avoid a join."""
    by_segment = quartile_profiles(materialize(sender_totals(payments))).groupBy(
        "risk_segment"
    )
    return by_segment.agg(
        F.count("*").alias("sender_count"),
        F.count_if(F.col("fraud_count") > 0).alias("fraud_senders"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("fraud_count").alias("fraud_count"),
        from_cents(F.sum("fraud_cents")).alias("fraud_amount"),
    ).withColumn("fraud_rate_pct", percentage("fraud_count", "txn_count"))


def rule_effectiveness(payments: DataFrame) -> DataFrame:
    """Compute each explanation rule's precision, recall and exclusive fraud hits. Rule 0 means no rule matched."""
    rules = explanation_rules()
    with_rule_mask = with_columns_computed_once(
        payments,
        {"met": sum(flag(rule.holds) * (1 << i) for i, rule in enumerate(rules))},
    )
    masks = [0, *(1 << i for i in range(len(rules)))]
    hit_conditions = [f"met & {mask} != 0" if mask else "met = 0" for mask in masks]
    rule_counts = array_from_sql(
        f"named_struct('rule_no', {rule_no}, 'hit_count', count_if({condition}), 'fraud_hits',"
        f" count_if({condition} AND is_fraud = 1), 'sole_fraud_hits', count_if(met = {mask} AND is_fraud = 1))"
        for rule_no, (mask, condition) in enumerate(zip(masks, hit_conditions))
    )
    aggregated = with_rule_mask.agg(
        rule_counts.alias("rules"), F.count_if(F.col("is_fraud") == 1).alias("frauds")
    )
    return (
        aggregated.select(F.inline("rules"), "frauds")
        .withColumns(
            {
                "precision": share("fraud_hits", "hit_count"),
                "recall": share("fraud_hits", "frauds"),
            }
        )
        .drop("frauds")
    )


def approx_bank_month_profile(
    payments: DataFrame, lg_config_k: int = 14, accuracy: int = 1000
) -> DataFrame:
    """Estimate distinct address counts and amount quantiles per month, bank and class.

    Uses mergeable sketches in a single pass. With the defaults, the distinct counts have a standard error of 0.8%
    and the quantiles have a rank error of at most 0.1%.
    """

    def approx_distinct_sql(role: str) -> str:
        # Hash first, because the HLL sketch ignores empty strings.
        hashed = f"IF({role}_upi IS NULL, NULL, xxhash64({role}_upi))"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {lg_config_k})) AS {role}_count"

    grouped = payments.groupBy(
        period_start("txn_ts", "month").alias("month_start"), "bank", "is_fraud"
    )
    profile = grouped.agg(
        F.count("*").alias("txn_count"),
        F.expr(approx_distinct_sql("sender")),
        F.expr(approx_distinct_sql("receiver")),
        F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy).alias("amounts"),
    )
    quantile_cols = {
        f"amount_p{percentile}": F.col("amounts")[i]
        for i, percentile in enumerate((50, 95, 99))
    }
    return profile.withColumns(quantile_cols).drop("amounts")
