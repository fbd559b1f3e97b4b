"""The six daily counters, aggregated per user and by gender, OS and age.

A user-day is keyed by date, user and attribute combination. Received messages are attributed only
to user-days that also sent a message, because the message log has attributes for senders only. If
a sender appears with two attribute combinations, their received messages count under both.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_like, is_view
from feedgauge.functions.arithmetic import sum_or_zero, totals
from feedgauge.operators.action_log import is_from_feed
from feedgauge.primitives.reshape import unpivot_dimensions, union_by_name
from feedgauge.primitives.spread import join_null_safe
from feedgauge.sources.slice_table import COUNTERS, SLICE_KEY

DIMENSIONS = ("gender", "os", "age")
USER_DAY_KEY = ("event_date", "user_id", "gender", "age", "os")


def aggregate_feed_user_days(feed: DataFrame) -> DataFrame:
    """Count post ``views`` and ``likes`` per user-day."""
    return feed.groupBy(*USER_DAY_KEY).agg(*_post_count_aggs())


def count_sent_messages(messages: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count ``messages_sent`` and distinct receivers (``users_sent``) per user-day.

    Each row represents ``weight`` messages. Spark computes the distinct count by first grouping on
    both sender and receiver, which spreads a high-volume sender across tasks and limits skew.
    """
    return messages.groupBy(*USER_DAY_KEY).agg(
        sum_or_zero(F.lit(weight), F.col("receiver_id").isNotNull()).alias(
            "messages_sent"
        ),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def count_received_messages(messages: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count ``messages_received`` and distinct senders (``users_received``) per day and receiver."""
    return (
        messages.filter(F.col("receiver_id").isNotNull())
        .groupBy("event_date", "receiver_id")
        .agg(
            sum_or_zero(F.lit(weight)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def aggregate_messenger_user_days(messages: DataFrame) -> DataFrame:
    """Compute the four messenger counters for each sender's user-day."""
    return _join_received_counts(
        count_sent_messages(messages), count_received_messages(messages)
    )


def aggregate_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute all six counters for each user-day in either log, defaulting missing counts to 0."""
    return (
        _union_service_user_days(feed, messages)
        .groupBy(*USER_DAY_KEY)
        .agg(*totals(*COUNTERS))
    )


def aggregate_by_dimension(
    counters: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum the six counters per day, dimension and value. Null values form their own group."""
    return (
        unpivot_dimensions(counters, dimensions)
        .groupBy(*SLICE_KEY)
        .agg(*totals(*COUNTERS))
    )


def compute_daily_slices(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the slices for every day in the logs.

    Feed counters are additive across users, so the large feed log is pre-aggregated by attribute
    combination in the scan stage and never shuffled by user.
    """
    feed_counts = feed.groupBy("event_date", *DIMENSIONS).agg(*_post_count_aggs())
    return aggregate_by_dimension(
        union_by_name(feed_counts, aggregate_messenger_user_days(messages))
    )


def slice_tallies(actions: DataFrame) -> DataFrame:
    """Compute additive partial aggregates for the slices from a batch of unified actions.

    Messages are counted under the sender's ``user_id`` and again, flagged ``incoming``, under the
    receiver's, so all of a user's counters can be derived from that user's rows alone. Feed rows
    are not keyed by user.
    """
    sender = F.when(~is_from_feed(), F.col("user_id")).alias("sender_id")
    user_by_direction = F.create_map(
        F.lit(False), "sender_id", F.lit(True), "receiver_id"
    )
    return (
        actions.groupBy("event_date", *DIMENSIONS, "service", sender, "receiver_id")
        .agg(*_post_count_aggs(), F.count_if(~is_from_feed()).alias("messages"))
        .select("*", F.explode(user_by_direction).alias("incoming", "user_id"))
        .filter(~F.col("incoming") | F.col("user_id").isNotNull())
    )


def slices_from_tallies(tallies: DataFrame) -> DataFrame:
    """Compute the slice contributions of the users in one or more ``slice_tallies`` outputs."""
    feed_counts = tallies.filter(is_from_feed()).select(
        "event_date", *DIMENSIONS, "views", "likes"
    )
    messages = tallies.filter(~is_from_feed()).withColumn("user_id", F.col("sender_id"))
    message_counts = _join_received_counts(
        count_sent_messages(messages.filter(~F.col("incoming")), F.col("messages")),
        count_received_messages(messages.filter("incoming"), F.col("messages")),
    )
    return aggregate_by_dimension(union_by_name(feed_counts, message_counts))


def compare_slices(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``current`` with a ``change_type`` of ``added``, ``changed``, or null if unchanged."""
    stored_counters = stored.select(*SLICE_KEY, F.struct(*COUNTERS).alias("stored"))
    change_type = F.when(F.col("stored").isNull(), "added").when(
        F.col("stored") != F.struct(*COUNTERS), "changed"
    )
    joined = join_null_safe(current, stored_counters, SLICE_KEY, "left")
    return joined.select(*SLICE_KEY, *COUNTERS, change_type.alias("change_type"))


def build_attribute_cube(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute distinct users and the six counters per day for every attribute grouping set."""
    sizes = range(len(DIMENSIONS) + 1)
    grouping_sets = [
        subset for size in sizes for subset in combinations(DIMENSIONS, size)
    ]
    group_cols = ["event_date", "dimensions", *DIMENSIONS]
    # Repartition by date and user first so the 8x row expansion is aggregated before any shuffle.
    return (
        _union_service_user_days(feed, messages)
        .repartition("event_date", "user_id")
        .select(
            "event_date",
            "user_id",
            *COUNTERS,
            F.inline(F.array(*map(_grouping_set_struct, grouping_sets))),
        )
        .groupBy(*group_cols, "user_id")
        .agg(*totals(*COUNTERS))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("users"), *totals(*COUNTERS))
    )


def _join_received_counts(sent: DataFrame, received: DataFrame) -> DataFrame:
    received_by_user = received.withColumnRenamed("receiver_id", "user_id")
    joined = sent.join(received_by_user, ["event_date", "user_id"], "left")
    return joined.fillna(0, ["messages_received", "users_received"])


def _post_count_aggs() -> list[Column]:
    has_post_id = F.col("post_id").isNotNull()
    return [
        F.count_if(is_view() & has_post_id).alias("views"),
        F.count_if(is_like() & has_post_id).alias("likes"),
    ]


def _union_service_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return union_by_name(
        aggregate_feed_user_days(feed), aggregate_messenger_user_days(messages)
    )


def _grouping_set_struct(kept: Sequence[str]) -> Column:
    fields = ", ".join(
        name if name in kept else f"NULL AS {name}" for name in DIMENSIONS
    )
    return F.expr(f"struct('{'+'.join(kept) or 'all'}' AS dimensions, {fields})")
