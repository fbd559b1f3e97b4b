"""Skew detection: separate keys that one task can sort from hot keys that would overload it.

Keys are counted in a fixed number of hash bins, so the statistics stay small at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.parallel import get_target_parallelism

NUM_HASH_BINS = 4_096

# Lower and upper bounds on how many rows a non-skewed bin may have above the median bin size.
CROWD_ROWS = (10_000, 250_000)

# Number of values (rows times columns) that take about 100 MB in a sort.
VALUES_PER_TASK = 8_000_000


def hash_bin(key: Sequence[Column | str]) -> Column:
    """Return the hash bin index for a key. Null keys are binned like any other value."""
    return F.pmod(F.xxhash64(*key), F.lit(NUM_HASH_BINS))


def flag_skewed_bins(bins: DataFrame) -> DataFrame:
    """Add a ``crowded`` flag to per-bin counts, true where ``size`` exceeds the median bin size by
    more than the average rows per task, clamped to the ``CROWD_ROWS`` bounds."""
    global_window = Window.partitionBy(F.lit(0))
    most_bins_empty = F.count("*").over(global_window) < NUM_HASH_BINS / 2
    median_size = F.when(most_bins_empty, 0).otherwise(
        F.median("size").over(global_window)
    )
    rows_per_task = F.sum("size").over(global_window) / get_target_parallelism(
        bins.sparkSession
    )
    lower_bound, upper_bound = map(F.lit, CROWD_ROWS)
    allowed_excess = F.least(F.greatest(rows_per_task, lower_bound), upper_bound)
    return bins.withColumn("crowded", F.col("size") > median_size + allowed_excess)


def repartition_and_split_skewed(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows, after an eager scan of only the key columns.

    Non-skewed rows are repartitioned by ``key`` into partitions of bounded size, so per-key work
    needs no further shuffle. Skewed rows are not shuffled, so the caller can pre-aggregate them.
    """
    bin_stats = _compute_bin_stats(df, key).collect()
    is_skewed = hash_bin(key).isin([row["bin"] for row in bin_stats if row["crowded"]])
    num_values = len(df.columns) * sum(
        row["size"] for row in bin_stats if not row["crowded"]
    )
    num_partitions = max(
        get_target_parallelism(df.sparkSession), num_values // VALUES_PER_TASK + 1
    )
    return df.filter(~is_skewed).repartition(num_partitions, *key), df.filter(is_skewed)


def split_skewed_rows(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed and skewed rows lazily, within a single query plan.

    Best used on the output of a shuffle, which Spark reuses instead of rescanning the source.
    Only the per-bin flags (at most ``NUM_HASH_BINS`` rows) are broadcast.
    """
    flags_df = _compute_bin_stats(df, key).select(
        F.col("bin").alias("_bin"), F.col("crowded").alias("_crowded")
    )
    flagged_df = df.join(F.broadcast(flags_df), hash_bin(key) == F.col("_bin"))
    non_skewed_df = flagged_df.filter(~F.col("_crowded"))
    skewed_df = flagged_df.filter("_crowded")
    return non_skewed_df.select(*df.columns), skewed_df.select(*df.columns)


def _compute_bin_stats(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    return flag_skewed_bins(
        df.groupBy(hash_bin(key).alias("bin")).agg(F.count("*").alias("size"))
    )
