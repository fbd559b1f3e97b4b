"""Descriptive statistics for experiment groups: sizes, averages and distributions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.experiments.units import UNIT_KEYS, with_smoothed_ctr
from feedgauge.functions.actions import ctr, pooled_ctr
from feedgauge.primitives.reshape import unpivot_dimensions, unpivot_metrics
from feedgauge.primitives.spread import join_null_safe
from feedgauge.sources.scratch import materialize
from feedgauge.stats.distributions import (
    compute_box_plot_stats,
    count_bins,
    compute_histogram,
    with_bins,
)
from feedgauge.stats.quantiles import exact_quantiles


def summarize_groups(units: DataFrame) -> DataFrame:
    """Compute unit counts, totals, pooled CTR, and mean and exact median unit CTR per group."""
    group_stats = units.groupBy("exp_group").agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("users_with_ctr"),
        F.sum("likes").alias("total_likes"),
        F.sum("views").alias("total_views"),
        pooled_ctr().alias("global_ctr"),
        F.avg("ctr").alias("mean_ctr"),
    )
    ctr_values = units.withColumn("value", F.col("ctr"))
    medians = exact_quantiles(ctr_values, ["exp_group"], {"median_ctr": 0.5}).drop("n")
    return join_null_safe(group_stats, medians, ["exp_group"], "left")


def get_top_viewers(units: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` units by views, ranked from 1.

    The limit is applied before the window, so only those rows move to a single partition.
    """
    sort_keys = [F.desc("views"), *UNIT_KEYS]
    row_no = F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no")
    return units.orderBy(*sort_keys).limit(limit).select(row_no, "*")


def compute_likes_views_scatter(units: DataFrame) -> DataFrame:
    """Count units per group and (likes, views) combination for a scatter plot."""
    return (
        units.groupBy("exp_group", "likes", "views")
        .agg(F.count("*").alias("users"))
        .withColumn("ctr", ctr())
    )


def compute_segment_histograms(
    units: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute a histogram of unit CTR for each dimension value, using shared bin edges."""
    binned = with_bins(units.withColumn("value", F.col("ctr")))
    return count_bins(
        unpivot_dimensions(binned, dimensions),
        ["dimension", "dimension_value"],
        "users",
    )


def compute_ctr_boxplot_stats(units: DataFrame, groups: Collection[int]) -> DataFrame:
    """Compute box plot statistics for each group's ``raw`` and ``smoothed`` CTR."""
    box_stats = compute_box_plot_stats(
        _unpivot_ctr_variants(units, groups), ["exp_group", "method"]
    )
    return box_stats.withColumnRenamed("n", "users")


def compute_smoothing_histogram(units: DataFrame, group: int) -> DataFrame:
    """Compute histograms of one group's ``raw`` and ``smoothed`` CTR, using shared bin edges."""
    return compute_histogram(
        materialize(_unpivot_ctr_variants(units, [group])), "users", series=["method"]
    )


def _unpivot_ctr_variants(units: DataFrame, groups: Collection[int]) -> DataFrame:
    variants = unpivot_metrics(
        with_smoothed_ctr(units, groups),
        {"raw": F.col("ctr"), "smoothed": F.col("smoothed_ctr")},
    )
    return variants.select("exp_group", F.col("metric").alias("method"), "value")
