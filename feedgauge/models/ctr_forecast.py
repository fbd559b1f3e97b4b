"""Per-user CTR forecasts based on the user's own history and on similar users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import DEFAULT_SMOOTHING_ALPHA
from feedgauge.functions.actions import (
    ctr,
    is_like,
    is_view,
    like_and_view_counts,
    pooled_ctr,
)
from feedgauge.functions.arithmetic import safe_divide
from feedgauge.models.profiles import clip_rate, reliability_weight, build_user_profiles
from feedgauge.models.regression import ROUNDING_DIGITS, fit_ridge
from feedgauge.primitives.spread import join_summary
from feedgauge.sources.scratch import materialize


def forecast_ctr(
    history: DataFrame,
    target: DataFrame,
    min_strength: float = 1.0,
    max_strength: float = 500.0,
) -> DataFrame:
    """Return, per viewer in ``target``, their likes and views there, a ``baseline_ctr`` from fixed
    smoothing, and a ``predicted_ctr``. Both estimates use only ``history``.

    The prediction improves on fixed smoothing in two ways: it shrinks toward the CTR of users with
    the same attributes, and it estimates the prior strength from the between-user variance. New
    users get the average user's CTR. The strength, in views, is clamped between ``min_strength``
    and ``max_strength``, because its estimate is infinite when users differ only by sampling noise.
    """
    profiles = materialize(
        build_user_profiles(history, likes=is_like(), views=is_view())
    ).withColumns(
        {"label": clip_rate(ctr()), "weight": reliability_weight(F.col("views"))}
    )
    with_priors = fit_ridge(profiles.filter(F.col("views") > 0))(profiles, "prior")
    weighted_mean_ctr = safe_divide(
        F.sum(F.col("weight") * F.col("label")), F.sum("weight")
    )
    global_stats = with_priors.agg(
        pooled_ctr().alias("pooled"),
        F.round(weighted_mean_ctr, ROUNDING_DIGITS).alias("typical"),
        F.round(_estimate_prior_strength(min_strength, max_strength), 2).alias(
            "strength"
        ),
    )

    user_history = with_priors.select(
        "user_id", F.struct("likes", "views", "prior").alias("past")
    )
    viewers = (
        target.groupBy("user_id")
        .agg(*like_and_view_counts())
        .filter(F.col("views") > 0)
    )

    def smooth_ctr(prior: Column, strength: Column) -> Column:
        likes, views = (
            F.coalesce(f"past.{name}", F.lit(0)) for name in ("likes", "views")
        )
        return (likes + strength * prior) / (views + strength)

    predicted_ctr = smooth_ctr(F.coalesce("past.prior", "typical"), F.col("strength"))
    return join_summary(
        viewers.join(user_history, "user_id", "left"), global_stats
    ).select(
        *viewers.columns,
        smooth_ctr(F.col("pooled"), F.lit(DEFAULT_SMOOTHING_ALPHA)).alias(
            "baseline_ctr"
        ),
        clip_rate(predicted_ctr).alias("predicted_ctr"),
    )


def _estimate_prior_strength(min_strength: float, max_strength: float) -> Column:
    """Estimate a beta prior's strength by the method of moments, from the ratio of the per-view
    variance to the between-user variance that remains after subtracting sampling noise.
    """
    prior = F.col("prior")
    weight = F.col("weight") ** 2
    inverse_views = safe_divide(F.lit(1), "views")
    per_view_var = prior * (1 - prior)
    between_user_var = F.sum(
        weight * ((F.col("label") - prior) ** 2 - per_view_var * inverse_views)
    )
    strength = F.when(
        between_user_var > 0,
        F.sum(weight * per_view_var * (1 - inverse_views)) / between_user_var - 1,
    )
    return F.greatest(F.least(strength, F.lit(max_strength)), F.lit(min_strength))
