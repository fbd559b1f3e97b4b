"""Daily and hourly KPIs for the feed and the whole app."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import is_like, is_view, like_and_view_counts
from feedgauge.functions.arithmetic import (
    percentage,
    safe_divide,
    rounded,
    rounded_ratio,
    sum_or_zero,
    totals,
)
from feedgauge.functions.clock import time_at
from feedgauge.functions.text import format_day_month
from feedgauge.operators.action_log import action_count_conditions
from feedgauge.operators.sessions import (
    DEFAULT_SESSION_RULE,
    SessionRule,
    aggregate_user_day_sessions,
)
from feedgauge.period import Period
from feedgauge.primitives.reshape import (
    unpivot_dimensions,
    unpivot_metrics,
    add_placeholder_rows,
)
from feedgauge.primitives.spread import join_summary

FEED_METRICS = ("dau", "likes", "views", "ctr", "likes_per_user", "views_per_user")
ACTIVITY_METRICS = (
    "sessions",
    "sessions_per_user",
    "minutes",
    "hours_per_user",
    "messages",
    "messages_per_user",
)


def feed_user_counts(feed: DataFrame) -> DataFrame:
    """Count ``likes`` and ``views`` per day and user, including users with only other feed actions."""
    return feed.groupBy("event_date", "user_id").agg(*like_and_view_counts())


def compute_daily_feed_metrics(user_counts: DataFrame) -> DataFrame:
    """Compute daily ``FEED_METRICS`` from one row per day and feed user. CTR is a percentage."""
    daily = user_counts.groupBy("event_date").agg(
        F.count("*").alias("dau"), *totals("likes", "views")
    )
    return daily.withColumns(_feed_rate_columns())


def compute_day_over_day(daily: DataFrame, day: date) -> DataFrame:
    """Return one row with a day's feed metrics and each as a percentage of the previous day's.

    A ratio of 100 means no change. The CTR ratio compares the rounded CTR, as reported, with the
    previous day's unrounded CTR.
    """
    count_cols = ("dau", "likes", "views")
    is_current_day = F.col("event_date") == day
    is_previous_day = F.col("event_date") == day - timedelta(1)
    day_totals = daily.agg(
        *(sum_or_zero(name, is_current_day).alias(name) for name in count_cols),
        *(
            sum_or_zero(name, is_previous_day).alias(f"earlier_{name}")
            for name in count_cols
        ),
    )
    ctr = percentage("likes", "views")
    return day_totals.select(
        *count_cols,
        ctr.alias("ctr"),
        *(
            percentage(name, f"earlier_{name}").alias(f"{name}_ratio")
            for name in count_cols
        ),
        percentage(ctr, safe_divide("earlier_likes", "earlier_views") * 100).alias(
            "ctr_ratio"
        ),
    )


def decompose_ctr_change(
    feed: DataFrame, day: date, dimensions: Sequence[str]
) -> DataFrame:
    """Decompose the day-over-day CTR change into rate and mix effects, in percentage points.

    A segment's ``rate_effect`` comes from the change in its own CTR, and its ``mix_effect`` from
    the change in its share of views (Kitagawa, 1955). Within each dimension, the effects sum to
    the total change.
    """
    days = {"earlier": day - timedelta(1), "later": day}
    count_aggs = {
        f"{label}_{name}": F.count_if(
            (F.col("event_date") == event_date) & action_filter
        )
        for label, event_date in days.items()
        for name, action_filter in (("likes", is_like()), ("views", is_view()))
    }
    dimension_counts = (
        feed.filter(Period(*days.values()).holds())
        .groupBy(*dimensions)
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
    )
    segments = unpivot_dimensions(dimension_counts, dimensions).groupBy(
        "dimension", "dimension_value"
    )
    overall_counts = dimension_counts.agg(
        *(sum_or_zero(name).alias(f"all_{name}") for name in count_aggs)
    )

    def share_change(name: str) -> Column:
        earlier, later = (
            safe_divide(f"{label}_{name}", f"all_{label}_views") for label in days
        )
        return (later - earlier) * 100

    def mean_ctr(prefix: str) -> Column:
        earlier, later = (
            safe_divide(f"{prefix}{label}_likes", f"{prefix}{label}_views")
            for label in days
        )
        return F.coalesce((earlier + later) / 2, earlier, later, F.lit(0.0))

    return join_summary(segments.agg(*totals(*count_aggs)), overall_counts).select(
        "dimension",
        "dimension_value",
        *count_aggs,
        (share_change("likes") - share_change("views") * mean_ctr("")).alias(
            "rate_effect"
        ),
        (share_change("views") * (mean_ctr("") - mean_ctr("all_"))).alias("mix_effect"),
    )


def compute_service_mix(user_days: DataFrame) -> DataFrame:
    """Count daily users of both services and of the messenger only, from ``count_user_days`` rows.

    Only views count as feed usage, so a user with just likes and messages is messenger-only.
    """
    return user_days.groupBy("event_date").agg(*_service_mix_aggs())


def compute_daily_app_metrics(
    actions: DataFrame, rule: SessionRule = DEFAULT_SESSION_RULE
) -> DataFrame:
    """Compute the daily service mix, ``FEED_METRICS`` and ``ACTIVITY_METRICS``.

    Makes a single pass over both logs. Per-user likes and views are divided by feed users
    (``dau``); the other per-user metrics are divided by ``app_users``.
    """
    daily = (
        aggregate_user_day_sessions(actions, action_count_conditions(), rule)
        .groupBy("event_date")
        .agg(
            *_service_mix_aggs(),
            F.count_if(F.col("feed_rows") > 0).alias("dau"),
            *totals("likes", "views", "messages", "sessions", "active_seconds"),
        )
    )
    minutes = F.col("active_seconds") / 60
    return daily.withColumns(
        {
            **_feed_rate_columns(),
            "sessions_per_user": rounded_ratio("sessions", "app_users"),
            "minutes": rounded(minutes, 1),
            "hours_per_user": rounded(safe_divide(minutes, "app_users") / 60),
            "messages_per_user": rounded_ratio("messages", "app_users"),
        }
    )


def build_metric_series(daily: DataFrame, annotated_points: int = 3) -> DataFrame:
    """Unpivot ``compute_daily_app_metrics`` to long format and flag each metric's latest points."""
    recency_window = Window.partitionBy("metric").orderBy(F.desc("event_date"))
    return (
        unpivot_metrics(daily, FEED_METRICS + ACTIVITY_METRICS)
        .filter((F.col("dau") > 0) | F.col("metric").isin(*ACTIVITY_METRICS))
        .select(
            "metric",
            "event_date",
            format_day_month("event_date").alias("date_label"),
            F.col("value").alias("metric_value"),
            (F.row_number().over(recency_window) <= annotated_points).alias(
                "annotated"
            ),
        )
    )


def compute_hourly_deviation(
    feed: DataFrame, period: Period, platforms: Sequence[str], baseline_days: int = 7
) -> DataFrame:
    """Compute z-scores of hourly users, views and likes per platform.

    The baseline is the same hour of the previous ``baseline_days`` days. Empty hours are filled
    with 0, since they are the outages this is meant to detect.
    """
    scan_period = Period(period.first - timedelta(baseline_days), period.last)
    group_keys = ["event_date", "hour", "os"]
    user_counts = (
        feed.filter(scan_period.holds() & F.col("os").isin(*platforms))
        .withColumn("hour", F.hour("time"))
        .groupBy(*group_keys, "user_id")
        .agg(*like_and_view_counts())
    )
    hourly_metrics = (
        add_placeholder_rows(
            user_counts, event_date=scan_period.dates(), hour=range(24), os=platforms
        )
        .groupBy(*group_keys)
        .agg(F.count("user_id").alias("users"), *totals("views", "likes"))
        .unpivot(group_keys, ["users", "views", "likes"], "metric", "metric_value")
    )
    baseline_window = (
        Window.partitionBy("hour", "os", "metric")
        .orderBy("event_date")
        .rowsBetween(-baseline_days, -1)
    )
    return (
        hourly_metrics.withColumns(
            {
                "baseline_mean": F.avg("metric_value").over(baseline_window),
                "baseline_sd": F.stddev_samp("metric_value").over(baseline_window),
            }
        )
        .filter(period.holds())
        .select(
            time_at(F.col("event_date"), F.col("hour") * 3600).alias("hour_start"),
            "os",
            "metric",
            "metric_value",
            "baseline_mean",
            "baseline_sd",
            safe_divide(
                F.col("metric_value") - F.col("baseline_mean"), "baseline_sd"
            ).alias("z"),
        )
    )


def _feed_rate_columns() -> dict[str, Column]:
    return {
        "ctr": percentage("likes", "views"),
        "likes_per_user": rounded_ratio("likes", "dau"),
        "views_per_user": rounded_ratio("views", "dau"),
    }


def _service_mix_aggs() -> list[Column]:
    user_count = F.count("*")
    action_count = sum_or_zero(F.col("likes") + F.col("views") + F.col("messages"))
    both_services_count = F.count_if((F.col("messages") > 0) & (F.col("views") > 0))
    messenger_only_count = F.count_if((F.col("messages") > 0) & (F.col("views") == 0))
    return [
        user_count.alias("app_users"),
        action_count.alias("actions"),
        rounded_ratio(action_count, user_count).alias("actions_per_user"),
        both_services_count.alias("both_users"),
        percentage(both_services_count, user_count).alias("both_pct"),
        messenger_only_count.alias("messenger_only_users"),
        percentage(messenger_only_count, user_count).alias("messenger_only_pct"),
    ]
