"""Audience metrics: active users, heavy hitters, cohort retention and growth accounting."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.functions.clock import week_start

# Lookback window in days for daily, weekly and monthly active users, including the current day.
AUDIENCE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 28}

_MAX_WINDOW_DAYS = max(AUDIENCE_WINDOW_DAYS.values())


def compute_rolling_audience(actions: DataFrame) -> DataFrame:
    """Compute exact ``dau``, ``wau`` and ``mau`` per day for the feed, the messenger and the app.

    Each visit covers the days until the user's next visit, so a user is counted once per day.
    Visits are aggregated by the number of days covered before being exploded over those days,
    which avoids multiplying the per-user rows by the window length.
    """
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id", "service").orderBy("event_date")
    )
    visit_counts = (
        actions.select("user_id", "event_date", "service")
        .distinct()
        .repartition("user_id")
        .withColumn("service", F.explode(F.array("service", F.lit("app"))))
        .withColumn(
            "stands",
            F.least(F.datediff(next_visit, "event_date"), F.lit(_MAX_WINDOW_DAYS)),
        )
        .filter(F.col("stands") > 0)
        .groupBy("service", "event_date", "stands")
        .agg(F.count("*").alias("users"))
    )
    audience_aggs = [
        sum_or_zero("users", F.col("age") < days).alias(name)
        for name, days in AUDIENCE_WINDOW_DAYS.items()
    ]
    return (
        _explode_following_days(visit_counts, F.col("stands"))
        .groupBy("service", "event_date")
        .agg(*audience_aggs)
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def build_audience_sketches(actions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of users per day and OS (by default at most 16 KB, 0.8% error)."""
    return actions.groupBy("event_date", "os").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")
    )


def estimate_rolling_audience(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` per day and OS by merging the daily sketches."""
    age_days = F.col("age")
    audience_aggs = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("sketch")))
        ).alias(name)
        for name, days in AUDIENCE_WINDOW_DAYS.items()
    ]
    return (
        _explode_following_days(sketches, F.lit(_MAX_WINDOW_DAYS))
        .groupBy("event_date", "os")
        .agg(*audience_aggs, F.min(age_days).alias("age"))
        .filter(age_days == 0)
        .drop("age")
    )


def find_heavy_hitters(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of a day's actions, without shuffling by user.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the day's actions.
    It is sized for an error of ``min_share`` / 8, so no qualifying user is missed and none below
    half of ``min_share`` is reported.
    """
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(28 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        actions.groupBy("event_date")
        .agg(F.count("*").alias("day_actions"), top_k.alias("frequent"))
        .select("*", F.inline("frequent").alias("user_id", "estimated_actions"))
        .filter(F.col("estimated_actions") >= F.col("day_actions") * (0.75 * min_share))
        .select("event_date", "user_id", "day_actions", "estimated_actions")
    )


def compute_cohort_retention(feed: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by first active day and traffic source.

    A user's source comes from their earliest row, with ties going to the smallest non-null value.
    """
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("time", F.asc_nulls_last("source"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    visits = (
        feed.groupBy("user_id", "event_date", "source")
        .agg(F.min("time").alias("time"))
        .select(
            "user_id",
            "event_date",
            F.first("event_date").over(history_window).alias("cohort_date"),
            F.first("source").over(history_window).alias("source"),
        )
        .distinct()
    )
    cohort_users = F.max("active_users").over(
        Window.partitionBy("cohort_date", "source")
    )
    return (
        visits.withColumn("day_offset", F.datediff("event_date", "cohort_date"))
        .groupBy("cohort_date", "source", "day_offset")
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .select("cohort_date", "source", "day_offset", "cohort_users", "active_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_weekly_growth_accounting(actions: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned (``gone``) users per week."""
    week = F.col("week_start")
    status = F.col("status")
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    previous_active_week = F.lag(week).over(user_window)
    next_active_week = F.lead(week).over(user_window)
    active_status = (
        F.when(previous_active_week.isNull(), "new")
        .when(previous_active_week == F.date_sub(week, 7), "retained")
        .otherwise("returned")
    )
    active_row = F.struct(week, status)
    churn_row = F.struct(
        F.date_add(week, 7).alias("week_start"), F.lit("gone").alias("status")
    )
    status_rows = F.when(F.col("stays"), F.array(active_row)).otherwise(
        F.array(active_row, churn_row)
    )
    return (
        actions.select("user_id", week_start(F.col("event_date")).alias("week_start"))
        .distinct()
        .withColumns(
            {"status": active_status, "stays": next_active_week == F.date_add(week, 7)}
        )
        .select(F.inline(status_rows))
        .groupBy("week_start")
        .agg(
            F.count_if(status != "gone").alias("active_users"),
            *(
                F.count_if(status == name).alias(f"{name}_users")
                for name in ("new", "retained", "returned", "gone")
            ),
        )
        .filter(F.col("active_users") > 0)
    )


def _explode_following_days(daily: DataFrame, num_days: Column) -> DataFrame:
    """Explode each row over ``num_days`` days starting at its date, with the offset as ``age``."""
    exploded = daily.withColumn("age", F.explode(F.sequence(F.lit(0), num_days - 1)))
    return exploded.withColumn("event_date", F.date_add("event_date", F.col("age")))
