"""Model evaluation against ground-truth labels.

Most functions take a *scored* DataFrame with the columns ``model_used``, ``is_fraud``, ``predicted_fraud`` and
``fraud_probability``: either the output of :func:`join_labels` or a model's held-out predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.numbers import (
    to_cents,
    flag,
    from_cents,
    rounded_ratio,
    share,
    total,
    to_wide_decimal,
)
from paysieve.functions.risk import (
    risk_band_columns,
    risk_label_count_aggs,
    has_transaction_id,
)
from paysieve.functions.times import to_micros, period_start
from paysieve.operators.lookup import salted_join
from paysieve.operators.ordering import running_sum, with_running_aggregates
from paysieve.schemas import MODEL_NAMES
from paysieve.session import materialize

MODEL_GROUP_COLUMNS = ("model_used",)

# Confusion matrix cells, as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
RATE_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "false_negative_rate",
    "false_positive_rate",
)


def join_labels(predictions: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join predictions to payments, keeping duplicate predictions and dropping unmatched ones."""
    return salted_join(
        predictions.filter(has_transaction_id()), payments, "transaction_id"
    )


def review_predictions(predictions: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join payment details onto each prediction and flag false negatives as ``missed``."""
    payment_details = payments.selectExpr(
        "transaction_id",
        "amount",
        "sender_upi",
        "hour_of_day",
        "velocity_1hr",
        "is_fraud AS actual_label",
    )
    renamed_predictions = predictions.withColumnRenamed(
        "predicted_fraud", "predicted_label"
    )
    joined = salted_join(renamed_predictions, payment_details, "transaction_id", "left")
    return joined.withColumn(
        "missed", F.expr("(actual_label = 1 AND predicted_label = 0) IS TRUE")
    )


def risk_bands(predictions: DataFrame) -> DataFrame:
    """Assign risk bands to logged probabilities and recompute each prediction at the scoring threshold."""
    band_cols = (column.alias(name) for name, column in risk_band_columns().items())
    return predictions.select("transaction_id", "model_used", "scored_at", *band_cols)


def risk_label_counts(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count predictions per risk band and those skipped for a missing probability. Supports batch and streaming."""
    skipped_count = F.count_if(F.col("risk_label").isNull()).alias("skipped_count")
    return (
        risk_bands(predictions)
        .groupBy(*group_cols)
        .agg(*risk_label_count_aggs(), skipped_count)
    )


def _confusion_count_aggs() -> list[Column]:
    return [
        F.expr(
            f"count_if(is_fraud = {label} AND predicted_fraud = {prediction}) AS {cell}"
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count fraudulent and legitimate rows."""
    return [
        F.expr("count_if(is_fraud = 1) AS positives"),
        F.expr("count_if(is_fraud = 0) AS negatives"),
    ]


def _with_rate_metrics(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    ratios = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision": (tp, F.greatest(tp + fp, F.lit(1))),
        "recall": (tp, F.greatest(tp + fn, F.lit(1))),
        "f1_score": (2 * tp, F.greatest(2 * tp + fp + fn, F.lit(1))),
        "false_negative_rate": (fn, fn + tp),
        "false_positive_rate": (fp, fp + tn),
    }
    return counts.withColumns(
        {name: rounded_ratio(*ratios[name], 4) for name in RATE_METRICS}
    )


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_COLUMNS
) -> DataFrame:
    """Compute the confusion matrix and fraud-class metrics. Precision, recall and F1 are 0 when undefined."""
    return _with_rate_metrics(scored.groupBy(*group_cols).agg(*_confusion_count_aggs()))


def _doubled_concordant_pairs(cumulative_negatives: Column | str) -> Column:
    """Return twice the number of concordant pairs for the positives at one score, counting ties as half."""
    return to_wide_decimal("positives") * (
        2 * to_wide_decimal(cumulative_negatives) - F.col("negatives")
    )


def model_metrics(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_COLUMNS
) -> DataFrame:
    """Compute :func:`classification_metrics` and the exact ROC-AUC in a single pass over the scored rows.

    ``positives`` and ``negatives`` count only rows with a non-null probability. The AUC is null if either is 0.
    """
    has_score = flag(F.col("fraud_probability").isNotNull())
    score_counts = materialize(
        scored.groupBy(*group_cols, "fraud_probability").agg(*_confusion_count_aggs())
    ).withColumns(
        {
            "positives": F.expr("fn + tp") * has_score,
            "negatives": F.expr("tn + fp") * has_score,
        }
    )
    cumulative = with_running_aggregates(
        score_counts,
        {"so_far": running_sum("negatives")},
        group_by=group_cols,
        order_by=["fraud_probability"],
    )
    totals = cumulative.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in (*CONFUSION_CELLS, "positives", "negatives")
        ),
        F.sum(_doubled_concordant_pairs("so_far")).alias("wins"),
    )
    doubled_pairs = 2 * to_wide_decimal("positives") * F.col("negatives")
    unrounded_auc = F.try_divide(
        F.col("wins").cast("double"), doubled_pairs.cast("double")
    )
    auc_cols = {
        "roc_auc": rounded_ratio("wins", doubled_pairs, 4),
        "unrounded_auc": unrounded_auc,
    }
    return _with_rate_metrics(totals).withColumns(auc_cols).drop("wins")


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_COLUMNS
) -> DataFrame:
    """Compute the exact ROC-AUC, rounded to four decimal places. Does not require ``predicted_fraud``."""
    with_dummy_predictions = scored.withColumn("predicted_fraud", F.lit(0))
    return model_metrics(with_dummy_predictions, group_cols).select(
        *group_cols, "positives", "negatives", "roc_auc"
    )


def flag_best_model(
    metrics: DataFrame, name_col: str, score_col: str, tie_break_order: Sequence[str]
) -> DataFrame:
    """Flag the row with the highest ``score_col``, breaking ties by ``tie_break_order`` and then by name."""
    metrics = materialize(metrics)
    tie_break_rank = F.nullifzero(
        F.array_position(F.lit(list(tie_break_order)), F.col(name_col))
    )
    best_row = metrics.orderBy(
        F.desc(score_col), tie_break_rank.asc_nulls_last(), name_col
    ).first()
    return metrics.withColumn(
        "is_best", F.col(name_col) == (best_row[name_col] if best_row else None)
    )


def model_comparison(scored: DataFrame) -> DataFrame:
    """Compare metrics across models and flag the one with the highest rounded F1."""
    metrics = model_metrics(scored).select(
        "model_used", "accuracy", "precision", "recall", "f1_score", "roc_auc"
    )
    return flag_best_model(metrics, "model_used", "f1_score", MODEL_NAMES)


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    return classification_report_from_counts(
        scored.groupBy("model_used").agg(*_confusion_count_aggs()), "model_used"
    )


def classification_report_from_counts(
    confusion_counts: DataFrame, *id_cols: str
) -> DataFrame:
    """Expand each row of confusion counts into the five :func:`classification_report` rows, keeping ``id_cols``."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    total_count = tn + fp + fn + tp
    null_metric = F.lit(None).cast("double")
    legit_metrics = [
        share(tn, tn + fn),
        share(tn, tn + fp),
        share(2 * tn, 2 * tn + fp + fn),
    ]
    fraud_metrics = [
        share(tp, tp + fp),
        share(tp, tp + fn),
        share(2 * tp, 2 * tp + fp + fn),
    ]
    report_rows = {
        "Legit": [*legit_metrics, tn + fp],
        "Fraud": [*fraud_metrics, fn + tp],
        "accuracy": [null_metric, null_metric, (tn + tp) / total_count, total_count],
        "macro avg": [
            *(
                (legit + fraud) / 2
                for legit, fraud in zip(legit_metrics, fraud_metrics)
            ),
            total_count,
        ],
        "weighted avg": [
            *(
                (legit * (tn + fp) + fraud * (fn + tp)) / total_count
                for legit, fraud in zip(legit_metrics, fraud_metrics)
            ),
            total_count,
        ],
    }
    cells = [
        cell for name, values in report_rows.items() for cell in (F.lit(name), *values)
    ]
    report = F.stack(F.lit(len(report_rows)), *cells).alias(
        "report_row", "precision", "recall", "f1_score", "support"
    )
    return confusion_counts.select(*id_cols, report)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and missed amount at every whole-percent threshold.

    Each row is counted once, in the bucket of the highest threshold it meets. The metrics are then derived by
    summing over each model's 101 buckets.
    """
    probability = F.col("fraud_probability")
    nearest_pct = F.rint(probability * 100)
    threshold_bucket = (
        (nearest_pct - flag(nearest_pct / 100 > probability))
        .cast("int")
        .alias("threshold_pct")
    )
    fraud_cents = total(F.when(F.col("is_fraud") == 1, to_cents("amount"))).alias(
        "fraud_cents"
    )
    buckets = (
        scored.filter(probability.isNotNull())
        .groupBy("model_used", threshold_bucket)
        .agg(*class_count_aggs(), fraud_cents)
    )
    buckets_by_model = buckets.groupBy("model_used").agg(
        F.collect_list(F.struct(*buckets.columns[1:])).alias("steps")
    )

    def sum_buckets(field: str, op: str) -> Column:
        return F.expr(
            f"aggregate(steps, 0L, (sum, s) -> sum + IF(s.threshold_pct {op} threshold_pct, s.{field}, 0))"
        )

    threshold_counts = buckets_by_model.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    ).withColumns(
        {
            "tn": sum_buckets("negatives", "<"),
            "fp": sum_buckets("negatives", ">="),
            "fn": sum_buckets("positives", "<"),
            "tp": sum_buckets("positives", ">="),
        }
    )
    return threshold_counts.select(
        "model_used",
        "threshold_pct",
        *CONFUSION_CELLS,
        share("tp", F.expr("tp + fp")).alias("precision"),
        share("tp", F.expr("tp + fn")).alias("recall"),
        from_cents(sum_buckets("fraud_cents", "<")).alias("missed_amount"),
    )


def monthly_missed_fraud(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count false negatives and false positives by model, month and bank, using each model's latest predictions."""
    # Pack the timestamp and prediction into one integer, because max over a struct forces a sort-based aggregation.
    latest_prediction = F.pmod(
        F.max(2 * to_micros("scored_at") + F.col("predicted_fraud")), 2
    ).alias("predicted_fraud")
    latest = (
        predictions.filter(has_transaction_id())
        .groupBy("transaction_id", "model_used")
        .agg(latest_prediction)
    )
    is_missed = F.expr("is_fraud = 1 AND predicted_fraud = 0")
    return (
        latest.join(payments, "transaction_id")
        .groupBy(
            "model_used", period_start("txn_ts", "month").alias("month_start"), "bank"
        )
        .agg(
            F.count("*").alias("scored_count"),
            F.expr("count_if(is_fraud = 1) AS fraud_count"),
            F.count_if(is_missed).alias("missed_count"),
            F.expr(
                "count_if(is_fraud = 0 AND predicted_fraud = 1) AS false_alarm_count"
            ),
            from_cents(total(F.when(is_missed, to_cents("amount")))).alias(
                "missed_amount"
            ),
        )
        .withColumn("miss_rate", F.try_divide("missed_count", "fraud_count"))
    )


def approx_monthly_auc(
    scored: DataFrame, bins: int = 2000, tolerance: float = 0.004
) -> DataFrame:
    """Approximate ROC-AUC per model and payment month from binned probabilities, to within ``tolerance``.

    Only pairs in a bin with multiple distinct scores can be miscounted, each by at most one half, which bounds
    the error. Months whose scores cluster so tightly that the bound exceeds ``tolerance`` fall back to the exact AUC.
    """
    group_cols = ["model_used", "month_start"]
    probability = F.col("fraud_probability")
    monthly = scored.filter(probability.isNotNull()).withColumn(
        "month_start", period_start("txn_ts", "month")
    )
    binned = monthly.groupBy(*group_cols, F.floor(probability * bins).alias("bin")).agg(
        *class_count_aggs(), (F.min(probability) < F.max(probability)).alias("mixed")
    )
    cumulative = binned.withColumn(
        "so_far",
        F.sum("negatives").over(Window.partitionBy(*group_cols).orderBy("bin")),
    )
    doubled_pairs = 2.0 * F.sum("positives") * F.sum("negatives")
    ambiguous_pairs = total(
        F.when(F.col("mixed"), 1.0 * F.col("positives") * F.col("negatives"))
    )
    estimates = materialize(
        cumulative.groupBy(*group_cols).agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                F.sum(_doubled_concordant_pairs("so_far")).cast("double"), doubled_pairs
            ).alias("roc_auc"),
            (ambiguous_pairs > tolerance * doubled_pairs).alias("too_coarse"),
        )
    )
    within_tolerance = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_keys = estimates.filter("too_coarse").select(group_cols)
    return (
        within_tolerance
        if fallback_keys.isEmpty()
        else within_tolerance.unionByName(
            roc_auc(monthly.join(fallback_keys, group_cols, "left_semi"), group_cols)
        )
    )
