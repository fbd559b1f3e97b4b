"""New-user conversion funnel, from viewing the feed to receiving a reply in the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_like, is_view
from feedgauge.functions.clock import epoch_seconds
from feedgauge.primitives.reshape import union_by_name
from feedgauge.sources.scratch import materialize
from feedgauge.stats.quantiles import exact_quantiles


def compute_first_week_funnel(
    feed: DataFrame, messages: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Compute conversion within ``window_hours`` and median time to convert, per cohort and step.

    Cohorts are defined by day of first use. Each step must be no earlier than the previous one:
    (1) a view, (2) a like, (3) a message to another user, (4) a strictly later reply to any such
    message. Events are deduplicated per second before joining, which bounds the rows that a
    high-volume user contributes for each post-independent event key.
    """
    epoch_second = epoch_seconds(F.col("time"))
    event_time = F.col("at")
    within_window = event_time < F.col("start") + window_hours * 3600
    users = materialize(
        union_by_name(
            feed.select("user_id", "time", "action"), messages.select("user_id", "time")
        )
        .groupBy("user_id")
        .agg(
            F.min("time").cast("date").alias("cohort_date"),
            F.min(epoch_second).alias("start"),
            F.min(F.when(is_view(), epoch_second)).alias("at"),
        )
    )
    likes = (
        feed.filter(is_like()).select("user_id", epoch_second.alias("at")).distinct()
    )
    sent_messages = materialize(
        messages.filter(F.col("user_id") != F.col("receiver_id"))
        .select(
            "user_id", F.col("receiver_id").alias("partner"), epoch_second.alias("at")
        )
        .distinct()
    )

    def find_first_event_after(
        previous_step: DataFrame, events: DataFrame, min_gap_seconds: int = 0
    ) -> DataFrame:
        """Return the earliest event per key that follows the previous step within the window."""
        event_keys = events.drop("at").columns
        join_keys = [name for name in event_keys if name in previous_step.columns]
        joined = events.join(previous_step.withColumnRenamed("at", "since"), join_keys)
        eligible_events = joined.filter(
            (event_time >= F.col("since") + min_gap_seconds) & within_window
        )
        return materialize(
            eligible_events.groupBy(*event_keys, "start").agg(
                F.min(event_time).alias("at")
            )
        )

    viewed = users.filter(within_window)
    liked = find_first_event_after(viewed, likes)
    messaged = find_first_event_after(liked, sent_messages)
    answered = find_first_event_after(
        messaged, sent_messages.toDF("partner", "user_id", "at"), min_gap_seconds=1
    )

    steps = {"viewed": viewed, "liked": liked, "wrote": messaged, "answered": answered}
    elapsed_seconds = event_time - F.col("start")
    step_durations = (
        step_df.select("user_id", elapsed_seconds.alias(name))
        for name, step_df in steps.items()
    )
    user_progress = materialize(
        union_by_name(users.select("user_id", "cohort_date"), *step_durations)
        .groupBy("user_id")
        .agg(
            F.min("cohort_date").alias("cohort_date"),
            F.array(*map(F.min, steps)).alias("waits"),
        )
    )
    user_steps = user_progress.select(
        "cohort_date", F.posexplode("waits").alias("step_no", "value")
    )
    user_steps = user_steps.withColumn("step_no", F.col("step_no") + 1)
    group_keys = ["cohort_date", "step_no"]
    return (
        user_steps.groupBy(*group_keys)
        .agg(F.count("*").alias("cohort_users"), F.count("value").alias("users"))
        .withColumn("conversion", F.col("users") / F.col("cohort_users"))
        .join(
            exact_quantiles(user_steps, group_keys, {"median_seconds": 0.5}).drop("n"),
            group_keys,
            "left",
        )
    )
