"""Combine the feed and message logs into a unified action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import action_kind, is_like, is_message, is_view
from feedgauge.primitives.reshape import union_by_name


def union_action_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, adding ``service`` and ``kind`` columns.

    Message rows get the action ``message``. Columns missing from either log are filled with nulls.
    """
    return union_by_name(
        feed.withColumn("service", F.lit("feed")),
        messages.withColumns(
            {"service": F.lit("messenger"), "action": F.lit("message")}
        ),
    ).withColumn("kind", action_kind())


def is_from_feed() -> Column:
    """Return a predicate matching action log rows that came from the feed log."""
    return F.col("service") == "feed"


def action_count_conditions() -> dict[str, Column]:
    """Map each user-day count in the app reports to the condition for the rows it counts."""
    return {
        "likes": is_like(),
        "views": is_view(),
        "messages": is_message(),
        "feed_rows": is_from_feed(),
    }


def count_user_days(actions: DataFrame) -> DataFrame:
    """Count ``likes``, ``views``, ``messages`` and ``feed_rows`` per day and user."""
    count_aggs = [
        F.count_if(condition).alias(name)
        for name, condition in action_count_conditions().items()
    ]
    return actions.groupBy("event_date", "user_id").agg(*count_aggs)
