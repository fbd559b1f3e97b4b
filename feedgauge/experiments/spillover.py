"""Count messages between experiment groups to detect potential treatment spillover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import totals
from feedgauge.period import Period
from feedgauge.primitives.as_of import match_as_of
from feedgauge.primitives.reshape import union_by_name
from feedgauge.primitives.spread import salt
from feedgauge.sources.scratch import materialize


def count_messages_between_groups(
    feed: DataFrame, messages: DataFrame, period: Period
) -> DataFrame:
    """Count the period's messages by sender group and receiver group as of the send time.

    A user's group comes from their latest feed row with a non-null group. Ties resolve to the
    smallest group, and the group is null if no such row exists yet.
    """
    # Bulk messages share one sender and timestamp, so salt with ``part`` to avoid join skew.
    message_counts = materialize(
        messages.filter(period.holds() & F.col("receiver_id").isNotNull())
        .groupBy(
            "user_id",
            "receiver_id",
            "time",
            salt("user_id", "receiver_id").alias("part"),
        )
        .agg(F.count("*").alias("messages"))
    )
    participant_id = F.explode(F.array("user_id", "receiver_id")).alias("user_id")
    groups = _lookup_group_as_of(
        message_counts.select(participant_id, "time", "part"),
        _get_group_observations(feed, period),
    )

    def alias_groups(user_col: str, group_col: str) -> DataFrame:
        return groups.withColumnsRenamed({"user_id": user_col, "group": group_col})

    sender_group_total = F.sum("messages").over(Window.partitionBy("sender_group"))
    return (
        message_counts.join(
            alias_groups("user_id", "sender_group"), ["user_id", "time", "part"]
        )
        .join(
            alias_groups("receiver_id", "receiver_group"),
            ["receiver_id", "time", "part"],
        )
        .groupBy("sender_group", "receiver_group")
        .agg(
            *totals("messages"),
            F.count_distinct("user_id", "receiver_id").alias("user_pairs"),
        )
        .withColumn("share", F.col("messages") / sender_group_total)
    )


def _lookup_group_as_of(lookup_keys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each distinct (user, time, part) in ``lookup_keys`` with its as-of ``group``."""
    events = union_by_name(lookup_keys.withColumn("asks", F.lit(True)), observations)
    return materialize(
        union_by_name(match_as_of(events, ["user_id"]), lookup_keys)
        .groupBy("user_id", "time")
        .agg(F.min("mark").alias("group"), F.collect_set("part").alias("part"))
        .withColumn("part", F.explode("part"))
    )


def _get_group_observations(feed: DataFrame, period: Period) -> DataFrame:
    """Return the timestamps at which each user was observed in each group.

    Before the period, only the latest timestamp per user and group is needed.
    """
    assigned_events = feed.filter(
        Period(last=period.last).holds() & F.col("exp_group").isNotNull()
    )
    time_in_period = F.when(period.holds(), F.col("time")).alias("moment")
    observations = assigned_events.groupBy(
        "user_id", F.col("exp_group").alias("mark"), time_in_period
    )
    return observations.agg(F.max("time").alias("time")).drop("moment")
