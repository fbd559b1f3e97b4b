"""Post engagement metrics: top posts and view-to-like delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import ctr, is_like, is_view, like_and_view_counts
from feedgauge.functions.clock import epoch_seconds
from feedgauge.operators.waits import compute_daily_wait_stats
from feedgauge.primitives.as_of import match_as_of
from feedgauge.primitives.spread import broadcast_if_small


def get_top_posts(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` most viewed posts with their reach, likes and CTR.

    Ranking needs only per-post counts. The expensive distinct viewer count is computed in a
    second scan, for the top posts only.
    """
    post_actions = feed.filter(F.col("post_id").isNotNull())
    rank_window = Window.partitionBy("event_date").orderBy(F.desc("views"), "post_id")
    top_posts = (
        post_actions.groupBy("event_date", "post_id")
        .agg(*like_and_view_counts())
        .withColumn("post_rank", F.row_number().over(rank_window))
        .filter(F.col("post_rank") <= top_n)
    )
    return (
        post_actions.filter(is_view())
        .join(broadcast_if_small(top_posts), ["event_date", "post_id"])
        .groupBy(*top_posts.columns)
        .agg(F.count_distinct("user_id").alias("viewers"))
        .select("event_date", "post_rank", "post_id", "views", "viewers", "likes")
        .withColumn("ctr", ctr())
    )


def match_likes_to_views(feed: DataFrame) -> DataFrame:
    """As-of join likes to views on user and post, and return daily match counts and delays."""
    view_time = F.when(is_view() & F.col("post_id").isNotNull(), F.col("time"))
    events = feed.filter(is_like() | is_view()).withColumns(
        {"asks": is_like(), "mark": view_time}
    )
    likes = match_as_of(events, ["user_id", "post_id"])
    delay_seconds = epoch_seconds(F.col("time")) - epoch_seconds(F.col("mark"))
    return compute_daily_wait_stats(
        likes, F.col("time"), delay_seconds, F.col("askers")
    ).select(
        "event_date",
        F.col("events").alias("likes"),
        F.col("ended").alias("matched"),
        (F.col("events") - F.col("ended")).alias("unmatched"),
        F.col("median_wait").alias("median_delay"),
        F.col("longest_wait").alias("max_delay"),
    )
