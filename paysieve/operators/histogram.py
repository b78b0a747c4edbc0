"""Equal-width histograms for a small number of series, including empty bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from paysieve.functions.numbers import flag, int_divide, to_wide_decimal
from paysieve.operators.lookup import join_lookup
from paysieve.session import materialize


def histogram(
    df: DataFrame,
    series_col: str,
    value_col: str,
    num_bins: int,
    scale: Column | int = 1,
) -> DataFrame:
    """Count the values of each series in ``num_bins`` equal-width bins spanning that series' range.

    Returns ``series_col, bin_no, bin_start, bin_end, count``. Bins include their start and exclude their end,
    except the last, which includes both. The range of a constant series is padded by 0.5 on each side. Integers
    are binned with exact arithmetic. Bin edges are divided by ``scale``, e.g. 100 for values in hundredths.
    """
    df = df.select(series_col, value_col).filter(F.col(value_col).isNotNull())
    ranges = materialize(
        df.groupBy(series_col).agg(
            F.min(value_col).alias("low"), F.max(value_col).alias("high")
        )
    )
    value = F.col(value_col)
    low = F.col("low")
    high = F.col("high")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    start = low / scale - padding
    end = high / scale + padding

    def bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, end).otherwise(
            start + index * ((end - start) / num_bins)
        )

    if isinstance(df.schema[value_col].dataType, IntegralType):
        index = int_divide(to_wide_decimal(value - low) * num_bins, high - low)
    else:
        nearest_edge = F.rint((value - low) / (high - low) * num_bins)
        index = nearest_edge - flag(value / scale < bin_edge(nearest_edge))
    bin_no = (
        F.when(low == high, num_bins // 2)
        .otherwise(F.least(index, F.lit(num_bins - 1)))
        .cast("int")
        + 1
    )

    counts = (
        join_lookup(df, ranges, series_col)
        .groupBy(series_col, bin_no.alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    )
    return all_bins.join(counts, [series_col, "bin_no"], "left").select(
        series_col,
        "bin_no",
        bin_edge(F.col("bin_no") - 1).alias("bin_start"),
        bin_edge(F.col("bin_no")).alias("bin_end"),
        F.zeroifnull("count").alias("count"),
    )
