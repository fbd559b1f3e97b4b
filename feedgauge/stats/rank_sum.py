"""Distributed Mann-Whitney U test that avoids ranking an entire sample in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import totals
from feedgauge.functions.probability import normal_two_sided_p_value
from feedgauge.stats import SIGNIFICANCE_LEVEL
from feedgauge.stats.ordering import magnitude_band


def mann_whitney_test(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a two-sided rank-sum test on ``value`` per group, ignoring nulls.

    ``u`` counts the control-treatment pairs in which the control value is larger, with ties
    counted as half; it is null if either arm is empty. ``z``, ``p_value`` and ``significant`` use
    the normal approximation with tie and continuity corrections, and are also null if all values
    are equal.

    Pairs within a magnitude band are counted by sorting that band. Pairs across bands are derived
    from the band totals.
    """
    value, treated = F.col("value"), F.col("treated")
    n_control = F.col("n_control").cast("double")
    n_treatment = F.col("n_treatment").cast("double")
    n_total = n_control + n_treatment

    value_counts_df = df.groupBy(*by, value).agg(
        F.count_if(value.isNotNull() & ~treated).alias("n_control"),
        F.count_if(value.isNotNull() & treated).alias("n_treatment"),
    )
    band_stats_df = (
        value_counts_df.withColumn("band", magnitude_band(value))
        .withColumn("below", _count_preceding_treatments([*by, "band"], "value"))
        .groupBy(*by, "band")
        .agg(
            *totals("n_control", "n_treatment"),
            F.sum(n_control * (F.col("below") + n_treatment / 2)).alias("u"),
            F.sum(n_total * (n_total - 1) * (n_total + 1)).alias("ties"),
            F.count_if(n_total > 0).alias("distinct_values"),
        )
    )
    group_stats_df = (
        band_stats_df.withColumn("below", _count_preceding_treatments(by, "band"))
        .groupBy(*by)
        .agg(
            *totals("n_control", "n_treatment", "ties", "distinct_values"),
            F.sum(F.col("u") + n_control * F.col("below")).alias("u"),
        )
    )

    n_pairs = n_control * n_treatment
    variance = n_pairs / 12 * (n_total + 1 - F.col("ties") / (n_total * (n_total - 1)))
    z = F.try_divide(F.abs(F.col("u") - n_pairs / 2) - 0.5, F.sqrt(variance))
    return (
        group_stats_df.select(
            *by,
            "n_control",
            "n_treatment",
            F.when(n_pairs > 0, F.col("u")).alias("u"),
            F.when((n_pairs > 0) & (F.col("distinct_values") > 1), z).alias("z"),
        )
        .withColumn("p_value", normal_two_sided_p_value(F.col("z")))
        .withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _count_preceding_treatments(by: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_treatment").over(running_window) - F.col("n_treatment")
