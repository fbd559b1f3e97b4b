"""Retention prediction: the probability that last week's active users return in the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.models.regression import fit_logistic
from feedgauge.operators.action_log import count_user_days
from feedgauge.period import Period
from feedgauge.sources.scratch import materialize

DAYS_PER_WEEK = 7


def predict_retention(
    actions: DataFrame,
    as_of: date,
    training_weeks: int = 1,
    history_days: int = 2 * DAYS_PER_WEEK,
) -> DataFrame:
    """Return ``active_days``, ``returned`` and its predicted ``probability`` for each user active
    in the week before ``as_of``.

    A logistic regression is trained on one snapshot for each of the previous ``training_weeks``,
    whose labels were known by ``as_of``. Features cover the ``history_days`` before each snapshot.
    Rows from ``as_of`` onward only populate ``returned`` and never leak into the model.
    """
    if training_weeks < 1 or history_days < DAYS_PER_WEEK:
        raise ValueError("training and history must each cover at least a week")
    snapshot_dates = [
        as_of - timedelta(weeks=offset) for offset in range(training_weeks + 1)
    ]
    snapshots = materialize(
        _aggregate_recent_usage(actions, snapshot_dates, history_days)
    )
    train_df = snapshots.filter(F.col("as_of") < as_of).withColumnRenamed(
        "returned", "label"
    )
    probability = fit_logistic(train_df, _build_features(history_days))
    if probability is None:
        # Without a model, treat each day as an independent trial at the user's recent activity rate.
        daily_probability = (F.col("active_days") + 1) / (DAYS_PER_WEEK + 2)
        probability = 1 - (1 - daily_probability) ** DAYS_PER_WEEK
    return snapshots.filter(F.col("as_of") == as_of).select(
        "user_id", "active_days", "returned", probability.alias("probability")
    )


def _aggregate_recent_usage(
    actions: DataFrame, snapshot_dates: list[date], history_days: int
) -> DataFrame:
    """Aggregate usage and the ``returned`` label for users active in the week before each snapshot."""
    period = Period(
        min(snapshot_dates) - timedelta(history_days),
        max(snapshot_dates) + timedelta(DAYS_PER_WEEK - 1),
    )
    days_ago = F.datediff("as_of", "event_date")
    in_last_week = days_ago.between(1, DAYS_PER_WEEK)
    in_history = days_ago.between(1, history_days)
    return (
        count_user_days(actions.filter(period.holds()))
        .withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .groupBy("as_of", "user_id")
        .agg(
            F.count_if(in_last_week).cast("int").alias("active_days"),
            F.count_if(in_history).alias("recent_days"),
            F.min(F.when(in_last_week, days_ago)).alias("days_away"),
            sum_or_zero("views", in_history).alias("views"),
            sum_or_zero("messages", in_history).alias("messages"),
            F.bool_or(days_ago.between(1 - DAYS_PER_WEEK, 0)).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )


def _build_features(history_days: int) -> list[Column]:
    count_cols = ("active_days", "recent_days", "days_away", "views", "messages")
    # Inactivity is a stronger churn signal for a user who is normally active every day.
    missed_visits = (F.col("days_away") - 1) * F.col("recent_days") / history_days
    return [*map(F.log1p, count_cols), missed_visits]
