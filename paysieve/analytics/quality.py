"""Data quality checks that payments should pass before they are used for reports or training."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.addresses import is_well_formed
from paysieve.schemas import PAYMENTS, REQUIRED_COLUMNS
from paysieve.sources.payment_csv import find_missing_columns, parse_well_formed_lines

# Expected range of the fraud share, and the exclusive lower bound on the share of well-formed sender addresses.
FRAUD_SHARE_RANGE = (0.02, 0.07)
MIN_VALID_SENDER_SHARE = 0.60


def delivery_checks(lines: DataFrame, source: str) -> DataFrame:
    """Run :func:`acceptance_checks` on a delivery's well-formed CSV lines and its file headers."""
    return acceptance_checks(
        parse_well_formed_lines(lines), source, find_missing_columns(lines)
    )


def acceptance_checks(
    payments: DataFrame, source: str, undeclared: Collection[str] = ()
) -> DataFrame:
    """Run all eight checks and return ``source, check_name, observed, passed``. Missing columns are treated as null.

    ``undeclared`` lists columns present in ``payments`` but absent from the source schema; they also count as missing.
    """
    missing_cols = [name for name in REQUIRED_COLUMNS if name not in payments.columns]
    with_required_cols = payments.withColumns(
        {name: F.lit(None).cast(PAYMENTS[name].dataType) for name in missing_cols}
    )

    row_count = F.count("*")
    fraud_share = F.try_divide(F.count_if(F.col("is_fraud") == 1), row_count)
    valid_share = F.try_divide(F.count_if(is_well_formed("sender_upi")), row_count)
    violation_counts = {
        "missing_columns": F.lit(
            len({*missing_cols, *undeclared} & set(REQUIRED_COLUMNS))
        ),
        "bad_amounts": row_count
        - F.count_if((F.col("amount") > 0) & ~F.isnan("amount")),
        "bad_hours": row_count - F.count_if(F.col("hour_of_day").between(0, 23)),
        "bad_labels": row_count - F.count_if(F.col("is_fraud").isin(0, 1)),
    }
    checks = {
        "row_count": (row_count, row_count > 0),
        "fraud_share": (fraud_share, fraud_share.between(*FRAUD_SHARE_RANGE)),
        "valid_sender_share": (valid_share, valid_share > MIN_VALID_SENDER_SHARE),
        **{name: (count, count == 0) for name, count in violation_counts.items()},
    }
    # Run the duplicate check as a separate aggregation so that only the ids are shuffled.
    duplicate_count = F.count("transaction_id") - F.count_distinct("transaction_id")
    results = _run_checks(with_required_cols, checks).unionByName(
        _run_checks(
            with_required_cols,
            {"repeated_ids": (duplicate_count, duplicate_count == 0)},
        )
    )
    return results.select(F.lit(source).alias("source"), "*")


def _run_checks(df: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            observed.cast("double").alias("observed"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )
        for name, (observed, passed) in checks.items()
    ]
    return df.agg(F.array(*result_structs).alias("results")).select(F.inline("results"))
