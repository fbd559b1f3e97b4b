"""Data quality counts of the duplicate, late and incomplete rows that distort daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.actions import is_message
from feedgauge.functions.arithmetic import sum_or_zero, totals
from feedgauge.functions.clock import is_late_arrival
from feedgauge.primitives.crowding import repartition_and_split_skewed
from feedgauge.sources import schemas

_DELIVERY_COUNTS = ("row_count", "repeated_rows", "late_rows")


def compute_log_quality(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row of defect counts per log and day."""
    is_invalid_action = F.col("action").isNull() | is_message()
    return _count_defects(
        feed, "feed", schemas.FEED, "post_id", is_invalid_action
    ).unionByName(
        _count_defects(
            messages, "message", schemas.MESSAGES, "receiver_id", F.lit(False)
        )
    )


def _count_defects(
    log: DataFrame,
    log_name: str,
    schema: StructType,
    target_col: str,
    is_invalid_action: Column,
) -> DataFrame:
    """Count one log's defects, aggregating by attribute set, then by user, then by day."""
    has_missing_attribute = (
        F.col("gender").isNull() | F.col("age").isNull() | F.col("os").isNull()
    )
    defect_conditions = {
        "no_target_rows": F.col(target_col).isNull(),
        "no_attribute_rows": has_missing_attribute,
        "odd_action_rows": is_invalid_action,
    }
    defect_aggs = [
        sum_or_zero("row_count", condition).alias(label)
        for label, condition in defect_conditions.items()
    ]
    return (
        _with_delivery_counts(
            log.filter(F.col("event_date").isNotNull()), schemas.event_columns(schema)
        )
        .groupBy("event_date", "user_id", "gender", "age", "os")
        .agg(*totals(*_DELIVERY_COUNTS), *defect_aggs)
        .groupBy("event_date", "user_id")
        .agg(
            *totals(*_DELIVERY_COUNTS, *defect_conditions),
            (F.count("*") > 1).alias("split"),
        )
        .groupBy("event_date")
        .agg(
            *totals(*_DELIVERY_COUNTS, *defect_conditions),
            F.count_if("split").alias("split_users"),
        )
        .select(F.lit(log_name).alias("log_name"), "*")
    )


def _with_delivery_counts(log: DataFrame, event_cols: list[str]) -> DataFrame:
    """Return the log's events with ``_DELIVERY_COUNTS`` columns that sum to per-event totals.

    Nearly all rows are unique, so map-side aggregation would buffer a whole file split without
    reducing it. Rows are instead sorted in tasks of bounded size, where each user-hour stays
    together and so compresses well. Only skewed user-hours, such as a burst of duplicates of one
    event, are pre-aggregated.
    """
    hour = F.hour("time")
    events = log.select(
        "event_date", *event_cols, is_late_arrival().cast("long").alias("late_rows")
    )
    non_skewed, skewed = repartition_and_split_skewed(
        events, ["user_id", "event_date", hour]
    )
    # Put time first: a sort is fastest when its leading column resolves most comparisons.
    other_cols = [name for name in event_cols if name != "time"]
    duplicate_window = Window.partitionBy(
        "time", *other_cols, "event_date", hour
    ).orderBy("late_rows")
    non_skewed_counts = non_skewed.withColumns(
        {
            "row_count": F.lit(1),
            "repeated_rows": (F.row_number().over(duplicate_window) > 1).cast("long"),
        }
    )
    skewed_counts = (
        skewed.groupBy("event_date", *event_cols)
        .agg(F.count("*").alias("row_count"), *totals("late_rows"))
        .withColumn("repeated_rows", F.col("row_count") - 1)
    )
    return non_skewed_counts.unionByName(skewed_counts)
