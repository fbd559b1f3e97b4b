"""Histogram binning and box plot statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import safe_divide
from feedgauge.primitives.spread import join_summary
from feedgauge.stats.quantiles import exact_quantiles

WHISKER_IQR_MULTIPLIER = 1.5


def with_bins(
    df: DataFrame, panels: Sequence[str] = (), bins: int | None = None
) -> DataFrame:
    """Assign each non-null ``value`` to an equal-width bin within its panel's value range.

    The last bin includes the maximum. If ``bins`` is omitted, the larger of the Sturges and
    Freedman-Diaconis bin counts is used. The ``panels`` columns, such as the metric name, must
    have low cardinality.
    """
    if bins is None:
        fractions = {"lowest": 0, "q1": 0.25, "q3": 0.75, "highest": 1}
        range_df = exact_quantiles(df, panels, fractions)
        target_bins = _auto_bin_count()
    else:
        bounds = F.min("value").alias("lowest"), F.max("value").alias("highest")
        range_df = df.groupBy(*panels).agg(*bounds)
        target_bins = F.lit(bins).cast("long")
    min_value = F.col("lowest")
    span = F.col("span")
    num_bins = F.col("bins")
    bin_spec_df = range_df.withColumn("span", F.col("highest") - min_value).select(
        *panels,
        min_value,
        span,
        F.when(span > 0, target_bins).otherwise(1).alias("bins"),
    )
    bin_index = F.floor(safe_divide(F.col("value") - min_value, span) * num_bins)
    return (
        join_summary(df.filter(F.col("value").isNotNull()), bin_spec_df, panels)
        .withColumn("bin", F.least(bin_index, num_bins - 1))
        .withColumns(
            {
                "bin_low": min_value + F.col("bin") * span / num_bins,
                "bin_width": span / num_bins,
            }
        )
        .drop("lowest", "span")
    )


def count_bins(binned_df: DataFrame, by: Sequence[str], count_column: str) -> DataFrame:
    """Count the rows of ``with_bins`` output per group and non-empty bin, as ``count_column``."""
    return binned_df.groupBy(*by, "bin", "bins", "bin_low", "bin_width").agg(
        F.count("*").alias(count_column)
    )


def compute_histogram(
    df: DataFrame,
    count_column: str,
    panels: Sequence[str] = (),
    series: Sequence[str] = (),
    bins: int | None = None,
) -> DataFrame:
    """Compute histograms of ``value``. Each panel has its own bins, shared by all its series."""
    return count_bins(with_bins(df, panels, bins), [*panels, *series], count_column)


def compute_box_plot_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, quartiles, whiskers and the outlier count of ``value`` per group.

    The ``by`` columns must have low cardinality.
    """
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    quartiles_df = exact_quantiles(df, by, {"q1": 0.25, "q2": 0.5, "q3": 0.75})
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        join_summary(df.filter(value.isNotNull()), quartiles_df, by)
        .groupBy(*quartiles_df.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def _auto_bin_count() -> Column:
    n = F.col("n")
    # The bit length of n - 1 gives ceil(log2(n)) without rounding error at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    freedman_diaconis = safe_divide(
        F.col("span") * F.cbrt(n), 2 * (F.col("q3") - F.col("q1"))
    )
    return F.greatest(sturges, F.ceil(freedman_diaconis))
