"""Involvement: the share of days between a user's first and last use on which they were active."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import percentage, rounded

INVOLVEMENT_COLUMNS = (
    "first_use",
    "last_use",
    "usage_days",
    "active_days",
    "involvement",
)


def compute_user_involvement(actions: DataFrame) -> DataFrame:
    """Compute ``INVOLVEMENT_COLUMNS`` per user, flagging those active every day as ``superactive``."""
    users = (
        _aggregate_active_days(actions)
        .groupBy("user_id")
        .agg(*_usage_range_aggs(), F.count("*").alias("days"))
    )
    return _with_involvement_metrics(users, F.col("days")).select(
        "user_id",
        *INVOLVEMENT_COLUMNS,
        (F.col("active_days") == F.col("usage_days")).alias("superactive"),
    )


def summarize_involvement(users: DataFrame) -> DataFrame:
    """Return one row with total and superactive user counts and the exact median involvement.

    The median keeps one counter per distinct value. Involvement is a ratio of two day counts, so
    its cardinality is bounded by the date range regardless of the number of users.
    """
    user_count = F.count("*")
    superactive_count = F.count_if(F.col("active_days") == F.col("usage_days"))
    return users.agg(
        user_count.alias("all_users"),
        superactive_count.alias("superactive"),
        percentage(superactive_count, user_count).alias("superactive_pct"),
        rounded(F.median("involvement")).alias("median_involvement"),
    )


def compute_involvement_quantiles(
    users: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate involvement quantiles with a mergeable sketch (rank error of 1 / ``accuracy``)."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("involvement", fractions, accuracy)
    return (
        users.agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("percent", "n", "estimate")
    )


def merge_involvement(existing: DataFrame, new_actions: DataFrame) -> DataFrame:
    """Upsert per-user ``INVOLVEMENT_COLUMNS`` from new actions of any date.

    Each user's distinct ``active_dates`` are stored alongside the metrics. The merge takes the
    union of these sets, so it is idempotent. ``change_type`` records whether each user was
    inserted, updated or unchanged.
    """
    incoming_state = (
        _aggregate_active_days(new_actions)
        .groupBy("user_id")
        .agg(
            F.struct(
                *_usage_range_aggs(), F.collect_list("event_date").alias("active_dates")
            ).alias("new")
        )
    )
    existing_state = existing.select(
        "user_id", F.struct("first_use", "last_use", "active_dates").alias("old")
    )
    old_dates = F.col("old.active_dates")
    new_dates = F.col("new.active_dates")
    merged_dates = F.coalesce(F.array_union(old_dates, new_dates), old_dates, new_dates)
    merged = existing_state.join(incoming_state, "user_id", "full").select(
        "user_id",
        "old",
        F.least("old.first_use", "new.first_use").alias("first_use"),
        F.greatest("old.last_use", "new.last_use").alias("last_use"),
        F.sort_array(merged_dates).alias("active_dates"),
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            F.col("old") == F.struct("first_use", "last_use", "active_dates"),
            "unchanged",
        )
        .otherwise("updated")
    )
    return _with_involvement_metrics(merged, F.size("active_dates")).select(
        "user_id",
        *INVOLVEMENT_COLUMNS,
        "active_dates",
        change_type.alias("change_type"),
    )


def _aggregate_active_days(actions: DataFrame) -> DataFrame:
    return actions.groupBy("user_id", "event_date").agg(
        F.min("time").alias("first_use"), F.max("time").alias("last_use")
    )


def _usage_range_aggs() -> list[Column]:
    return [F.min("first_use").alias("first_use"), F.max("last_use").alias("last_use")]


def _with_involvement_metrics(users: DataFrame, active_days: Column) -> DataFrame:
    usage_days = (
        F.datediff(F.col("last_use").cast("date"), F.col("first_use").cast("date")) + 1
    )
    return users.withColumns(
        {
            "usage_days": usage_days,
            "active_days": active_days.cast("int"),
            "involvement": active_days / usage_days,
        }
    )
