"""Bucketed tests: users are hashed into buckets by id, and each bucket is one observation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import Pair, assign_arms, add_pair_placeholders
from feedgauge.functions.actions import pooled_ctr
from feedgauge.functions.arithmetic import totals
from feedgauge.functions.hashing import hash_bucket
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.stats.distributions import compute_histogram
from feedgauge.stats.ordering import with_positions
from feedgauge.stats.quantiles import order_statistic
from feedgauge.stats.rank_sum import mann_whitney_test
from feedgauge.stats.t_tests import welch_test

DEFAULT_NUM_BUCKETS = 50


def build_bucket_table(
    units: DataFrame, buckets: int = DEFAULT_NUM_BUCKETS, id_type: str = "bigint"
) -> DataFrame:
    """Compute ``users``, the pooled ``bucket_ctr`` and ``ctr9`` per group and bucket.

    ``ctr9`` is the 90th percentile of unit CTR: the value at position floor(0.9 * n) of the
    bucket's n sorted CTRs, without interpolation. Only distinct CTRs are sorted. User ids are cast
    to ``id_type`` before hashing; pass ``int`` to reproduce the buckets of a system with 32-bit
    ids.
    """
    bucket = hash_bucket(F.col("user_id").cast(id_type), buckets).alias("bucket")
    ctr_counts = units.groupBy("exp_group", bucket, F.col("ctr").alias("value")).agg(
        F.count("*").alias("users"),
        F.count("ctr").alias("weight"),
        *totals("likes", "views"),
    )
    return (
        with_positions(ctr_counts, ["exp_group", "bucket"])
        .groupBy("exp_group", "bucket")
        .agg(
            *totals("users"),
            pooled_ctr().alias("bucket_ctr"),
            order_statistic(0.9).alias("ctr9"),
        )
    )


def compute_bucket_histogram(buckets: DataFrame, bins: int = 40) -> DataFrame:
    """Compute a histogram of ``bucket_ctr`` per group, using shared bin edges."""
    values = buckets.withColumnRenamed("bucket_ctr", "value")
    return compute_histogram(values, "buckets", series=["exp_group"], bins=bins)


def compare_buckets(
    buckets: DataFrame, pair: Pair, metrics: Sequence[str] = ("bucket_ctr", "ctr9")
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on each ``build_bucket_table`` metric."""
    values = unpivot_metrics(
        add_pair_placeholders(assign_arms(buckets, [pair]), [pair]), metrics
    )

    def format_results(
        results: DataFrame, method: str, statistic_col: str
    ) -> DataFrame:
        return results.select(
            "metric",
            F.lit(method).alias("method"),
            "n_control",
            "n_treatment",
            F.col(statistic_col).alias("statistic"),
            "p_value",
            "significant",
        )

    return format_results(welch_test(values, ["metric"]), "welch", "t").unionByName(
        format_results(mann_whitney_test(values, ["metric"]), "mann_whitney", "u")
    )
