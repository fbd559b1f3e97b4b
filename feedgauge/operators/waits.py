"""Daily wait time statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.stats.ordering import magnitude_band, with_banded_positions
from feedgauge.stats.quantiles import quantile


def compute_daily_wait_stats(
    df: DataFrame, event_time: Column, wait_seconds: Column, event_count: Column
) -> DataFrame:
    """Compute daily ``events``, completed waits (``ended``), and the exact median and maximum wait.

    Each row represents ``event_count`` events at ``event_time`` that waited ``wait_seconds``, which
    is null if the wait has not ended. Only distinct wait times are sorted, within narrow value
    ranges, so no single task sorts a whole day.
    """
    wait_counts = (
        df.groupBy(
            event_time.cast("date").alias("event_date"), wait_seconds.alias("value")
        )
        .agg(sum_or_zero(event_count).alias("events"))
        .withColumn(
            "weight", F.when(F.col("value").isNotNull(), F.col("events")).otherwise(0)
        )
    )
    return (
        with_banded_positions(
            wait_counts, ["event_date"], magnitude_band(F.col("value"))
        )
        .groupBy("event_date")
        .agg(
            sum_or_zero("events").alias("events"),
            sum_or_zero("weight").alias("ended"),
            quantile(0.5).alias("median_wait"),
            F.max("value").alias("longest_wait"),
        )
    )
