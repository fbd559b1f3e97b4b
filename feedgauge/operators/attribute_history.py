"""SCD Type 2 history of each user's attributes and experiment group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.primitives.crowding import repartition_and_split_skewed
from feedgauge.sources.scratch import materialize

TRACKED_ATTRIBUTES = ("gender", "age", "os", "country", "source", "exp_group")

_USER_DAY_KEYS = ["user_id", "event_date"]


def build_attribute_history(actions: DataFrame) -> DataFrame:
    """Return one row per user and period in which none of the ``TRACKED_ATTRIBUTES`` changed.

    Each attribute takes its latest non-null value, with timestamp ties going to the smallest value.
    ``valid_to`` is exclusive, and null for the last period. Non-skewed users need one shuffle and
    one sort. Only skewed users are processed per day, which takes several shuffles.
    """
    non_skewed, skewed = repartition_and_split_skewed(
        actions.select(*_USER_DAY_KEYS, "time", *TRACKED_ATTRIBUTES), ["user_id"]
    )
    return _build_periods_by_user(non_skewed).unionByName(
        _build_periods_by_user_day(skewed)
    )


def _build_periods_by_user(actions: DataFrame) -> DataFrame:
    """Build validity periods with one sort per user, ignoring rows with a null ``time``."""
    masked_attributes = {
        name: F.when(F.col("time").isNotNull(), F.col(name))
        for name in TRACKED_ATTRIBUTES
    }
    next_start = F.lead("time").over(Window.partitionBy("user_id").orderBy("time"))
    return (
        _detect_state_changes(actions.withColumns(masked_attributes), ["user_id"])
        .select("user_id", "time", next_start.alias("valid_to"), "state.*")
        .dropna(subset=["user_id", "time"])
        .withColumnRenamed("time", "valid_from")
    )


def _build_periods_by_user_day(actions: DataFrame) -> DataFrame:
    """Build validity periods for users with any number of actions. Sorts only within a user-day,
    using one summary row per day to propagate attribute values and the next start across days.
    """
    intraday_window = Window.partitionBy(*_USER_DAY_KEYS).orderBy("time")
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    intraday_changes = materialize(_detect_state_changes(actions, _USER_DAY_KEYS))
    forward_filled_state = _attribute_struct(
        lambda name: F.last(f"closing.{name}", True).over(prior_days_window)
    )
    opening_states = (
        intraday_changes.groupBy(*_USER_DAY_KEYS)
        .agg(F.max_by("state", "time").alias("closing"))
        .select(
            *_USER_DAY_KEYS,
            F.when(F.row_number().over(user_window) > 1, forward_filled_state).alias(
                "opening"
            ),
        )
    )
    previous_state = F.coalesce(F.lag("state").over(intraday_window), "opening")
    period_starts = materialize(
        intraday_changes.join(opening_states.hint("merge"), _USER_DAY_KEYS)
        .withColumn(
            "state",
            _attribute_struct(
                lambda name: F.coalesce(f"state.{name}", f"opening.{name}")
            ),
        )
        .withColumn("same", F.equal_null("state", previous_state))
        .filter(~F.col("same"))
        .select(
            *_USER_DAY_KEYS,
            "time",
            "state",
            F.lead("time").over(intraday_window).alias("next_start"),
        )
    )
    later_day_starts = period_starts.groupBy(*_USER_DAY_KEYS).agg(
        F.lead(F.min("time")).over(user_window).alias("later_start")
    )
    return period_starts.join(later_day_starts.hint("merge"), _USER_DAY_KEYS).select(
        "user_id",
        F.col("time").alias("valid_from"),
        F.coalesce("next_start", "later_start").alias("valid_to"),
        "state.*",
    )


def _detect_state_changes(actions: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return each partition's initial ``state`` and every change to it, forward-filling nulls."""
    time_window = Window.partitionBy(*partition_cols).orderBy("time")
    return (
        actions.groupBy(*partition_cols, "time")
        .agg(*(F.min(name).alias(name) for name in TRACKED_ATTRIBUTES))
        .withColumn(
            "state",
            _attribute_struct(lambda name: F.last(name, True).over(time_window)),
        )
        .withColumn("same", F.equal_null("state", F.lag("state").over(time_window)))
        .filter(~F.col("same"))
        .select(*partition_cols, "time", "state")
    )


def _attribute_struct(value_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(value_fn(name).alias(name) for name in TRACKED_ATTRIBUTES))
