"""Poisson bootstrap of pooled CTR (Hanley and MacGibbon, 2006)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import safe_divide, sum_or_zero
from feedgauge.parallel import get_target_parallelism
from feedgauge.primitives.reshape import add_placeholder_rows
from feedgauge.stats import SIGNIFICANCE_LEVEL

REPLICATES = 2_000


def bootstrap_ctr(
    units_df: DataFrame, replicates: int = REPLICATES, seed: int = 0
) -> DataFrame:
    """Compute each arm's pooled CTR and the difference between them, per ``replicate``.

    Each unit gets a Poisson(1) weight. The weights of k units with the same likes and views sum to
    a single Poisson(k) draw, so the cost scales with the number of distinct (likes, views) points
    rather than users. Each point has its own random seed, which makes the result independent of
    row order, partitioning and task retries.
    """
    point_key = ("treated", "likes", "views")
    weighted_df = (
        units_df.groupBy(*point_key)
        .agg(F.count("*").alias("units"))
        .withColumn("stream", F.xxhash64(F.lit(seed).cast("long"), *point_key))
        .repartition(get_target_parallelism(units_df.sparkSession), "stream")
        .mapInArrow(
            partial(_compute_weighted_totals, replicates=replicates),
            "replicate int, treated boolean, likes long, views long",
        )
    )

    def pooled_ctr(arm_filter: Column) -> Column:
        return safe_divide(
            sum_or_zero("likes", arm_filter), sum_or_zero("views", arm_filter)
        )

    control_ctr = pooled_ctr(~F.col("treated"))
    treatment_ctr = pooled_ctr(F.col("treated"))
    return (
        add_placeholder_rows(
            weighted_df, replicate=F.sequence(F.lit(1), F.lit(replicates))
        )
        .groupBy("replicate")
        .agg(
            control_ctr.alias("control_ctr"),
            treatment_ctr.alias("treatment_ctr"),
            (treatment_ctr - control_ctr).alias("difference"),
        )
    )


def summarize_bootstrap(replicates: DataFrame) -> DataFrame:
    """Return one row with the 95% percentile interval of the difference and a two-sided p-value.

    The p-value is twice the smaller tail probability at 0.
    """
    difference = F.col("difference")
    valid_count = F.count(difference)
    smaller_tail_count = F.least(
        F.count_if(difference <= 0), F.count_if(difference >= 0)
    )
    p = F.when(
        valid_count > 0,
        F.least(2 * (smaller_tail_count + 1) / (valid_count + 1), F.lit(1.0)),
    )
    return replicates.agg(
        F.percentile(difference, SIGNIFICANCE_LEVEL / 2).alias("ci_low"),
        F.percentile(difference, 1 - SIGNIFICANCE_LEVEL / 2).alias("ci_high"),
        p.alias("boot_p"),
        (p < SIGNIFICANCE_LEVEL).alias("significant"),
    )


def _compute_weighted_totals(
    points: Iterator[pa.RecordBatch], replicates: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of weighted likes and views, per arm and replicate."""
    sums = {treated: np.zeros((2, replicates), np.int64) for treated in (False, True)}
    for batch in points:
        for point in batch.to_pylist():
            rng = np.random.default_rng(point["stream"] % 2**64)
            weights = rng.poisson(point["units"], replicates)
            sums[point["treated"]] += np.outer(
                [point["likes"], point["views"]], weights
            )
    for treated, (likes, views) in sums.items():
        yield pa.record_batch(
            {
                "replicate": np.arange(1, replicates + 1, dtype=np.int32),
                "treated": np.full(replicates, treated),
                "likes": likes,
                "views": views,
            }
        )
