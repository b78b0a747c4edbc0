"""The 21 model features: per-payment rule features, plus lookup features derived from the ledger."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.analytics.senders import quartile_profiles, segment_code, sender_activity
from paysieve.functions.numbers import total
from paysieve.functions.signals import FIELD_DEFAULTS, with_defaults, with_rule_features
from paysieve.operators.lookup import (
    join_lookup,
    estimate_row_bytes,
    measure_table_bytes,
)
from paysieve.operators.ordering import with_row_number
from paysieve.schemas import FEATURES
from paysieve.session import run_concurrently, materialize
from paysieve.sources.store import CommitLog

CATEGORICAL_FIELDS = ("bank", "category")

# Placeholder that replaces a null bank or category before encoding.
MISSING_CATEGORY = "nan"


def feature_columns() -> list[Column]:
    """Return the feature columns cast to double, in feature vector order."""
    return [F.expr(f"double({name}) AS {name}") for name in FEATURES]


def _fill_missing_category(field: str) -> Column:
    return F.coalesce(field, F.lit(MISSING_CATEGORY))


@dataclass(frozen=True)
class SenderLookup:
    """Lookup table of ``rfm_total`` and ``risk_segment`` by sender, with its size and the median ``rfm_total``."""

    table: DataFrame
    size_bytes: int
    median_total: float

    @classmethod
    def fit(cls, payments: DataFrame) -> SenderLookup:
        """Build the lookup by profiling the senders in ``payments``."""
        return cls.of(quartile_profiles(sender_activity(payments)))

    @classmethod
    def of(cls, profiles: DataFrame) -> SenderLookup:
        """Wrap existing profiles. The exact median is cheap because ``rfm_total`` has only ten distinct values."""
        lookup_df = profiles.select("sender_upi", "rfm_total", "risk_segment")
        size_bytes, median = lookup_df.agg(
            total(estimate_row_bytes(lookup_df)), F.median("rfm_total")
        ).first()
        return cls(
            lookup_df,
            size_bytes,
            FIELD_DEFAULTS["rfm_total"] if median is None else median,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``has_profile``, ``rfm_total``, ``risk_segment`` and ``risk_segment_enc``.

        Unknown senders default to the median ``rfm_total`` and the Medium segment code.
        """
        has_profile = F.col("risk_segment").isNotNull()
        return join_lookup(df, self.table, "sender_upi", self.size_bytes).withColumns(
            {
                "has_profile": has_profile,
                "rfm_total": F.coalesce("rfm_total", F.lit(self.median_total)),
                "risk_segment_enc": F.when(
                    has_profile, segment_code("rfm_total")
                ).otherwise(FIELD_DEFAULTS["risk_segment_enc"]),
            }
        )


@dataclass(frozen=True)
class CategoryCodeLookup:
    """Label encoding table (``field, value, code``): a code is the index among the field's sorted distinct values."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def fit(cls, payments: DataFrame) -> CategoryCodeLookup:
        """Assign codes to the banks and categories in ``payments``, with no limit on cardinality."""
        unpivoted_df = payments.unpivot(
            [],
            [
                _fill_missing_category(field).alias(field)
                for field in CATEGORICAL_FIELDS
            ],
            "field",
            "value",
        )
        distinct_df = materialize(unpivoted_df.distinct())
        numbered_df = with_row_number(
            distinct_df, "place", group_by=["field"], order_by=["value"]
        )
        codes_df = materialize(
            numbered_df.selectExpr("field", "value", "int(place - 1) AS code")
        )
        return cls(codes_df, measure_table_bytes(codes_df))

    def attach(self, df: DataFrame, code_nulls: bool = True) -> DataFrame:
        """Add ``bank_enc`` and ``category_enc``, which are null for unknown values.

        If ``code_nulls`` is false, null values are also treated as unknown.
        """
        for field in CATEGORICAL_FIELDS:
            codes_df = self.table.filter(F.col("field") == field).selectExpr(
                "value AS _text", f"code AS {field}_enc"
            )
            df = df.withColumn(
                "_text", _fill_missing_category(field) if code_nulls else F.col(field)
            )
            df = join_lookup(df, codes_df, "_text", self.size_bytes).drop("_text")
        return df


@dataclass(frozen=True)
class FeatureLookups:
    """The lookup tables for features computed over the whole ledger. None of them depends on the label."""

    senders: SenderLookup
    codes: CategoryCodeLookup

    @classmethod
    def fit(cls, payments: DataFrame) -> FeatureLookups:
        """Build both lookups from ``payments``."""
        steps = [
            lambda: SenderLookup.fit(payments),
            lambda: CategoryCodeLookup.fit(payments),
        ]
        return cls(*run_concurrently(payments.sparkSession, steps))

    def save(self, location: str) -> None:
        """Atomically publish the tables from :meth:`write` as a new version at ``location``."""
        with CommitLog(
            self.senders.table.sparkSession, location
        ).new_version() as folder:
            self.write(folder)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FeatureLookups:
        """Load the latest version published by :meth:`save`."""
        return cls.read(spark, CommitLog(spark, location).latest().path)

    def write(self, folder: str) -> None:
        """Write the tables ``sender_profiles``, ``bank_codes`` and ``category_codes`` into a folder."""
        spark = self.senders.table.sparkSession
        tables = {
            f"{field}_codes": self.codes.table.filter(F.col("field") == field)
            for field in CATEGORICAL_FIELDS
        }
        tables["sender_profiles"] = self.senders.table
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            ],
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FeatureLookups:
        """Read the tables written by :meth:`write`."""

        def read_codes() -> CategoryCodeLookup:
            codes_df = spark.read.parquet(
                *(f"{folder}/{field}_codes" for field in CATEGORICAL_FIELDS)
            )
            return CategoryCodeLookup(codes_df, measure_table_bytes(codes_df))

        steps = [
            lambda: SenderLookup.of(spark.read.parquet(f"{folder}/sender_profiles")),
            read_codes,
        ]
        return cls(*run_concurrently(spark, steps))

    def engineer(self, payments: DataFrame) -> DataFrame:
        """Add all feature columns to ``payments``. An unknown bank or category gets code 0."""
        return with_rule_features(self.codes.attach(self.senders.attach(payments)))

    def enrich(self, requests: DataFrame) -> DataFrame:
        """Fill null profile and code fields in parsed requests, and add ``known_sender``.

        The request's own value takes precedence, then the lookup value, then the default.
        """
        lookup_cols = {
            name: F.when(F.col("has_profile"), F.col(name))
            for name in ("rfm_total", "risk_segment_enc")
        }
        lookup_cols |= {
            f"{field}_enc": F.col(f"{field}_enc") for field in CATEGORICAL_FIELDS
        }
        renamed_df = requests.withColumnsRenamed(
            {name: f"_own_{name}" for name in ("sender_upi", *lookup_cols)}
        )
        joined_df = self.senders.attach(
            renamed_df.withColumn("sender_upi", F.col("profile_key"))
        )
        joined_df = self.codes.attach(joined_df, code_nulls=False).withColumn(
            "sender_upi", F.col("_own_sender_upi")
        )
        filled_df = joined_df.withColumns(
            {
                name: F.coalesce(f"_own_{name}", value)
                for name, value in lookup_cols.items()
            }
        )
        return with_defaults(
            filled_df.select(
                *requests.columns, F.col("has_profile").alias("known_sender")
            )
        )


def feature_matrix(
    payments: DataFrame, lookups: FeatureLookups | None = None
) -> DataFrame:
    """Return ``transaction_id``, the unscaled features and ``is_fraud``. Lookups are fit on ``payments`` if omitted."""
    features_df = (lookups or FeatureLookups.fit(payments)).engineer(payments)
    return features_df.select("transaction_id", *feature_columns(), "is_fraud")
