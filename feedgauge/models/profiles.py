"""Per-user features for the CTR models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The number of views at which a user's own CTR is about as informative as the average user's.
DEFAULT_PRIOR_STRENGTH = 20

_ATTRIBUTES = ("gender", "age", "os", "source", "country")


def build_user_profiles(feed: DataFrame, **conditions: Column) -> DataFrame:
    """Return, per user, a row count for each named condition and their latest attributes as
    ``traits``, an array of tokens such as ``os=ios`` or ``age=20``. Ages are bucketed by decade.
    """
    recency_window = Window.partitionBy("user_id").orderBy(F.desc("time"), *_ATTRIBUTES)
    full_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    normalized = {
        name: F.lower(F.trim(F.col(name).cast("string"))) for name in _ATTRIBUTES
    }
    normalized["age"] = F.floor(F.col("age") / 10) * 10
    traits = [
        F.concat_ws("=", F.lit(name), value) for name, value in normalized.items()
    ]
    return (
        feed.groupBy("user_id", *_ATTRIBUTES)
        .agg(
            F.max("time").alias("time"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .withColumns(
            {
                "recency": F.row_number().over(recency_window),
                **{name: F.sum(name).over(full_window) for name in conditions},
            }
        )
        .filter(F.col("recency") == 1)
        .select("user_id", *conditions, F.array(*traits).alias("traits"))
    )


def reliability_weight(views: Column) -> Column:
    """Return the sample weight of a user's CTR. It saturates at 1, so no account can dominate."""
    return views / (views + DEFAULT_PRIOR_STRENGTH)


def clip_rate(value: Column) -> Column:
    """Clip a value to [0, 1], preserving nulls."""
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
