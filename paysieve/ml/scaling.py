"""Feature standardisation using the mean and population standard deviation.

MLlib's ``StandardScaler`` divides by the sample standard deviation and zeroes a feature that was constant in
training, which would hide a new value of that feature at scoring time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.vectors import array_from_sql, double_literal
from paysieve.schemas import FEATURES
from paysieve.sources import files


def feature_moments(features: Sequence[str] = FEATURES) -> Column:
    """Return an aggregate with a ``feature, mean, std`` struct per feature; both statistics are null on empty input.

    Sums accumulate floating-point error, so a constant feature is detected by ``min == max`` and gets that exact
    value as its mean and 0 as its standard deviation.
    """
    raw_stats = array_from_sql(
        f"struct('{name}' AS feature, double(min({name})) AS low, double(max({name})) AS high,"
        f" try_divide(sum(double({name})), count(*)) AS mean, stddev_pop({name}) AS std)"
        for name in features
    )

    def finalize_moments(stats: Column) -> Column:
        is_constant = stats["low"] == stats["high"]
        mean = F.when(is_constant, stats["low"]).otherwise(stats["mean"])
        std = F.when(is_constant, 0.0).otherwise(stats["std"])
        return F.struct(
            stats["feature"].alias("feature"), mean.alias("mean"), std.alias("std")
        )

    return F.transform(raw_stats, finalize_moments)


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler: the ordered feature names, with the mean and divisor of each."""

    features: Sequence[str]
    means: Sequence[float]
    divisors: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Fit the scaler on features that contain no nulls. Constant features get a divisor of 1."""
        return cls.of(df.agg(feature_moments(features)).first()[0])

    @classmethod
    def of(cls, moments: Sequence[Row]) -> Scaler:
        """Build a scaler from the result of :func:`feature_moments`."""
        features, means, stds = zip(*moments)
        return cls(
            list(features),
            [mean or 0.0 for mean in means],
            [std or 1.0 for std in stds],
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters to a new JSON file so they can be applied to other data later."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Scaler:
        """Load a scaler saved by :meth:`write`."""
        return cls(**files.read_json(spark, path))

    def vector(self) -> Column:
        """Return the scaled features as an array column, resolving the input columns by name."""
        return array_from_sql(
            f"({name} - {double_literal(mean)}) / {double_literal(divisor)}"
            for name, mean, divisor in zip(self.features, self.means, self.divisors)
        )


def feature_skew(train_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return each feature's training and serving moments, and its mean shift in training standard deviations."""
    train_stats_df, serving_stats_df = (
        df.agg(feature_moments().alias("all"))
        .select(F.inline("all"))
        .toDF("feature", f"{prefix}_mean", f"{prefix}_std")
        for prefix, df in (("train", train_df), ("serving", serving_df))
    )
    joined_df = train_stats_df.join(serving_stats_df, "feature")
    return joined_df.withColumn(
        "mean_shift",
        F.expr("(serving_mean - train_mean) / IF(train_std > 0, train_std, 1)"),
    )
