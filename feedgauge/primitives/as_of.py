"""As-of lookups: match each event to the nearest earlier or later event with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.primitives.crowding import split_skewed_rows


def match_as_of(
    events_df: DataFrame, on: Sequence[str], ahead: bool = False
) -> DataFrame:
    """Match each lookup event to the latest ``mark`` for its key at or before its ``time``.

    An event either requests a lookup (``asks`` is true) or supplies a value (``mark`` is not null).
    Ties on time resolve to the smallest value. With ``ahead``, the earliest value at or after the
    time is used instead. Null keys match each other. Each output row has the key, ``time``, the
    number of lookup events it represents (``askers``), and ``mark``, which is null if unmatched.

    Events are first aggregated to one row per key and timestamp. Non-skewed keys are sorted in a
    single window. Skewed keys are also partitioned by day, which limits each of their window
    partitions to one day's distinct timestamps.
    """
    timeline_df = (
        events_df.groupBy(*on, "time")
        .agg(F.count_if("asks").alias("askers"), F.min("mark").alias("mark"))
        .filter((F.col("askers") > 0) | F.col("mark").isNotNull())
    )
    non_skewed_df, skewed_df = split_skewed_rows(timeline_df, on)
    return _match_by_key(non_skewed_df, on, ahead).unionByName(
        _match_by_key_and_day(skewed_df, on, ahead)
    )


def _match_by_key(timeline_df: DataFrame, on: Sequence[str], ahead: bool) -> DataFrame:
    """Match using one sort per key. A ``mark`` with a null time is not filled into other rows."""
    timestamped_mark = F.when(F.col("time").isNotNull(), F.col("mark"))
    nearest_mark = F.coalesce(
        "mark", _forward_fill(on, [_sort_order("time", ahead)], mark=timestamped_mark)
    )
    # Repartition first so that the derived copy of the mark column is not shuffled.
    return (
        timeline_df.repartition(*on)
        .withColumn("mark", nearest_mark)
        .filter(F.col("askers") > 0)
    )


def _match_by_key_and_day(
    timeline_df: DataFrame, on: Sequence[str], ahead: bool
) -> DataFrame:
    """Match keys of any size by partitioning on key and day. Rows are matched within their day,
    and only one row per day is used to fill values across days."""
    timeline_df = (
        timeline_df.withColumn(
            "key_day", F.struct(*on, F.col("time").cast("date").alias("day"))
        )
        # Sort on a leading hash because numbers compare much faster than structs.
        .withColumn("lead", F.xxhash64("key_day")).withColumn(
            "mark", _forward_fill(["lead", "key_day"], [_sort_order("time", ahead)])
        )
    )
    key_cols = [f"key_day.{name}" for name in on]
    day_boundary_mark = F.min_by("mark", "time") if ahead else F.max_by("mark", "time")
    is_unmatched = (F.col("askers") > 0) & F.col("mark").isNull()
    carryover_df = (
        timeline_df.groupBy("lead", "key_day")
        .agg(day_boundary_mark.alias("mark"), F.bool_or(is_unmatched).alias("needed"))
        .withColumn(
            "carried",
            _forward_fill(key_cols, [_sort_order("key_day.day", ahead)], until=-1),
        )
        .filter(F.col("needed") & F.col("carried").isNotNull())
        .select("lead", "key_day", "carried")
    )
    return (
        timeline_df.filter(F.col("askers") > 0)
        .join(carryover_df, ["lead", "key_day"], "left")
        .select(
            *key_cols, "time", "askers", F.coalesce("mark", "carried").alias("mark")
        )
    )


def _sort_order(column: str, ahead: bool) -> Column:
    return F.desc(column) if ahead else F.asc(column)


def _forward_fill(
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    until: int = 0,
    mark: Column | str = "mark",
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, until)
    )
    return F.last(mark, ignorenulls=True).over(window)
