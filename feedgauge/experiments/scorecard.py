"""Scorecard comparing control and treatment CTR using six statistical methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import Pair, assign_arms, with_smoothed_ctr
from feedgauge.primitives.reshape import (
    unpivot_metrics,
    union_by_name,
    add_placeholder_rows,
)
from feedgauge.stats.bootstrap import summarize_bootstrap
from feedgauge.stats.rank_sum import mann_whitney_test
from feedgauge.stats.t_tests import welch_test


def build_ctr_scorecard(
    units: DataFrame, buckets: DataFrame, replicates: DataFrame, pair: Pair
) -> DataFrame:
    """Build one row per ``method`` from a pair's unit table, bucket table and bootstrap replicates.

    ``statistic`` is the t-statistic (control minus treatment) or the control arm's U statistic.
    The bootstrap row has a confidence interval and ``boot_p`` instead of ``statistic`` and
    ``p_value``.
    """

    def build_test_input(df: DataFrame, **column_by_method: str) -> DataFrame:
        metric_cols = {
            method: F.col(column) for method, column in column_by_method.items()
        }
        values = unpivot_metrics(assign_arms(df, [pair]), metric_cols).select(
            "metric", "treated", "value"
        )
        return add_placeholder_rows(values, metric=column_by_method)

    welch_input = union_by_name(
        build_test_input(
            with_smoothed_ctr(units, pair), welch="ctr", smoothed_welch="smoothed_ctr"
        ),
        build_test_input(buckets, bucket_welch="bucket_ctr"),
    )
    mann_whitney_input = union_by_name(
        build_test_input(units, mann_whitney="ctr"),
        build_test_input(buckets, bucket_mann_whitney="bucket_ctr"),
    )
    return union_by_name(
        welch_test(welch_input, ["metric"]).withColumnRenamed("t", "statistic"),
        mann_whitney_test(mann_whitney_input, ["metric"]).withColumnRenamed(
            "u", "statistic"
        ),
        summarize_bootstrap(replicates).withColumn("metric", F.lit("bootstrap")),
    ).select(
        F.col("metric").alias("method"),
        "statistic",
        "p_value",
        "ci_low",
        "ci_high",
        "boot_p",
        "significant",
    )
