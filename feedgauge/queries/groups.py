"""Queries for user-level metrics, totals and distributions in the experiment groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments import describe
from feedgauge.experiments.buckets import compute_bucket_histogram, build_bucket_table
from feedgauge.experiments.units import (
    UNIT_KEYS,
    assign_arms,
    get_group_ids,
    build_unit_table,
    with_linearized_likes,
    with_smoothed_ctr,
)
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.queries.inputs import read_feed_log, load_all_group_units
from feedgauge.queries.scope import DEFAULT_SCOPE, Scope
from feedgauge.sources.scratch import materialize
from feedgauge.stats.distributions import compute_histogram

ATTRIBUTES = ("gender", "age", "country", "os", "source")


def user_ctr(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return likes, views and CTR per group and user in the test week."""
    return build_unit_table(read_feed_log(spark, folder, scope.test_period))


def user_ctr_by_attributes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return user CTR for control and treatment, with gender, age, country, OS and source."""
    return build_unit_table(
        read_feed_log(spark, folder, scope.test_period), scope.pair, ATTRIBUTES
    )


def user_ctr_first_rows(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the top five users by views in the test week, to help spot automated accounts."""
    return describe.get_top_viewers(
        load_all_group_units(spark, folder, scope.test_period)
    )


def group_ctr_summary(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each group's size, mean and median user CTR, and global CTR in the test week."""
    units_df = load_all_group_units(spark, folder, scope.test_period)
    return describe.summarize_groups(materialize(units_df))


def bucket_metrics(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute pooled CTR and the 0.9 quantile of user CTR for each of a group's 50 hash buckets."""
    return build_bucket_table(_load_test_units(spark, folder, scope))


def bucket_ctr_histogram(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute a 40-bin histogram of bucket CTR, to check whether it is approximately normal."""
    return compute_bucket_histogram(materialize(bucket_metrics(spark, folder, scope)))


def smoothed_ctr(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Shrink each user's CTR toward their group's CTR, to reduce noise from users with few views."""
    return with_smoothed_ctr(_load_test_units(spark, folder, scope), scope.pair)


def linearized_likes(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each user's likes minus the likes expected at the control group's CTR."""
    units_df = build_unit_table(
        read_feed_log(spark, folder, scope.test_period), get_group_ids(scope.pairs)
    )
    return with_linearized_likes(assign_arms(units_df, scope.pairs)).select(
        *UNIT_KEYS, "pair.control_group", "likes", "views", "control_ctr", "lin_likes"
    )


def user_metric_histograms(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute histograms of CTR, likes, views and linearized likes, on bins shared by both groups."""
    arms_df = assign_arms(_load_test_units(spark, folder, scope), [scope.pair])
    units_df = materialize(with_linearized_likes(arms_df))
    metrics_df = unpivot_metrics(units_df, ["ctr", "likes", "views", "lin_likes"])
    return compute_histogram(
        metrics_df, "users", panels=["metric"], series=["exp_group"]
    )


def segment_ctr_histograms(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute histograms of the treatment group's CTR by OS, source, country and gender."""
    feed_df = read_feed_log(spark, folder, scope.test_period)
    units_df = build_unit_table(feed_df, [scope.pair.treatment], ATTRIBUTES)
    return describe.compute_segment_histograms(
        materialize(units_df), ["os", "source", "country", "gender"]
    )


def smoothed_ctr_histogram(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count raw and smoothed treatment CTR in shared bins, to check if smoothing hides bimodality."""
    units_df = build_unit_table(
        read_feed_log(spark, folder, scope.test_period), [scope.pair.treatment]
    )
    return describe.compute_smoothing_histogram(units_df, scope.pair.treatment)


def ctr_box_summary(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute quartiles, whiskers and outliers of raw and smoothed CTR in control and treatment."""
    return describe.compute_ctr_boxplot_stats(
        materialize(_load_test_units(spark, folder, scope)), scope.pair
    )


def likes_views_density(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count control and treatment users at each point of the likes-versus-views scatter plot."""
    return describe.compute_likes_views_scatter(_load_test_units(spark, folder, scope))


def _load_test_units(spark: SparkSession, folder: str, scope: Scope) -> DataFrame:
    return build_unit_table(read_feed_log(spark, folder, scope.test_period), scope.pair)
