"""A two-component binomial mixture for checking whether a group has one like rate or two."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import safe_divide, sum_or_zero
from feedgauge.models.trials import aggregate_trial_counts
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.primitives.spread import MAX_BROADCAST_ROWS, join_summary
from feedgauge.sources.scratch import materialize
from feedgauge.stats.ordering import magnitude_band, with_banded_positions

_GROUP_KEYS = ["exp_group"]
_PARAMETERS = ("low_rate", "high_rate", "high_share")
_MIN_EM_STEPS = 6

# Keep rates and mixing weights this far from 0 and 1, so that no unit has zero likelihood.
_EPSILON = 1e-15


def fit_binomial_mixture(
    units: DataFrame,
    num_quantiles: int = 12,
    tolerance: float = 1e-4,
    max_iter: int = 200,
) -> DataFrame:
    """Return, per group, ``low_rate``, ``high_rate``, the mixing weight ``high_share``, and the mean
    log-likelihood per unit under the mixture (``score``) and a single rate (``single_score``).

    Expectation-maximization is initialized from splits at ``num_quantiles`` quantiles of the exact
    rates. Each iteration is one aggregation over the distinct (likes, views) points, covering all
    groups and initializations. After a minimum number of iterations, it stops once each group's
    best fit improves by less than ``tolerance``, or with a warning after ``max_iter``.
    """
    points = materialize(aggregate_trial_counts(units))
    initial_splits = materialize(_compute_initial_splits(points, num_quantiles))
    can_broadcast = initial_splits.count() <= MAX_BROADCAST_ROWS

    def join_to_points(fits: DataFrame) -> DataFrame:
        return join_summary(
            points, F.broadcast(fits) if can_broadcast else fits, _GROUP_KEYS
        )

    is_high = (_observed_rate() > F.col("start.cut")) | (
        F.col("start.ties") & (_observed_rate() == F.col("start.cut"))
    )
    initial_points = join_to_points(initial_splits).withColumn(
        "score", F.lit(None).cast("double")
    )
    fits = materialize(
        _run_m_step(initial_points, is_high.cast("double"), F.col("score"))
    )
    log_low = F.log1p(-F.col("high_share")) + _log_likelihood(F.col("low_rate"))
    log_high = F.log("high_share") + _log_likelihood(F.col("high_rate"))
    log_mixture = F.greatest(log_low, log_high) + F.log1p(
        F.exp(-F.abs(log_low - log_high))
    )
    responsibility = F.exp(log_high - log_mixture)
    is_improving = (F.max_by("gain", "score") >= tolerance).alias("rising")
    for iteration in range(1, max_iter + 1):
        fits = materialize(
            _run_m_step(join_to_points(fits), responsibility, log_mixture)
        )
        if (
            iteration >= _MIN_EM_STEPS
            and fits.groupBy(*_GROUP_KEYS).agg(is_improving).filter("rising").isEmpty()
        ):
            break
    else:
        warnings.warn(
            f"the mixture fit has not converged in {max_iter} steps", stacklevel=2
        )

    sort_key = F.struct(F.round("score", 9), "start")
    best_fits = fits.groupBy(*_GROUP_KEYS).agg(
        F.max_by(F.struct(*_PARAMETERS), sort_key).alias("best")
    )
    views = F.col("hits") + F.col("misses")
    return (
        join_to_points(best_fits.select(*_GROUP_KEYS, "best.*"))
        .groupBy(*_GROUP_KEYS, *_PARAMETERS)
        .agg(
            sum_or_zero("users").alias("users"),
            *(
                _user_weighted_mean(F.col(name)).alias(name)
                for name in ("hits", "misses")
            ),
            _user_weighted_mean(log_mixture).alias("score"),
        )
        .withColumn("single_score", _log_likelihood(F.col("hits") / views))
        .select(*_GROUP_KEYS, "users", "single_score", *_PARAMETERS, "score")
    )


def _compute_initial_splits(points: DataFrame, num_quantiles: int) -> DataFrame:
    """Return each group's EM initializations as ``start`` structs, holding the rate to split at
    (``cut``) and whether equal rates go to the high component (``ties``).

    Splits are evenly spaced quantiles, weighted once by user count and once by the squared error
    of the single-rate model, where one very active account can outweigh all other users.
    """
    users = F.col("users")
    hits = F.col("hits")
    views = F.col("hits") + F.col("misses")
    pooled_rates = points.groupBy(*_GROUP_KEYS).agg(
        (F.sum(users * hits) / F.sum(users * views)).alias("one")
    )
    squared_error = users * (hits - F.col("one") * views) ** 2 / views
    rates = (
        unpivot_metrics(
            join_summary(points, pooled_rates, _GROUP_KEYS),
            {"users": users, "misfit": squared_error},
        )
        .groupBy(*_GROUP_KEYS, "metric", _observed_rate().alias("rate"))
        .agg(F.sum("value").alias("weight"))
        .filter(F.col("weight") > 0)
        .withColumnRenamed("rate", "value")
    )
    levels = F.lit(
        [1e-12, *((i + 0.5) / num_quantiles for i in range(num_quantiles)), 1 - 1e-12]
    )
    cdf_lower = F.col("start") / F.col("n")
    cdf_upper = (F.col("start") + F.col("weight")) / F.col("n")
    return (
        with_banded_positions(
            rates, [*_GROUP_KEYS, "metric"], magnitude_band(F.col("value"))
        )
        .filter(F.exists(levels, lambda level: level.between(cdf_lower, cdf_upper)))
        .withColumn("ties", F.explode(F.lit([False, True])))
        .select(
            *_GROUP_KEYS, F.struct(F.col("value").alias("cut"), "ties").alias("start")
        )
        .distinct()
    )


def _run_m_step(
    points: DataFrame, responsibility: Column, log_likelihood: Column
) -> DataFrame:
    """Re-estimate the parameters per initialization from the high component's ``responsibility``.
    Also return the ``score`` of the incoming parameters and its ``gain`` over the previous score.
    """

    def clip_probability(value: Column) -> Column:
        return F.least(F.greatest(value, F.lit(_EPSILON)), F.lit(1 - _EPSILON))

    def weighted_rate(weight: Column) -> Column:
        hits, misses = (
            F.sum(F.col("users") * weight * F.col(name)) for name in ("hits", "misses")
        )
        return clip_probability(safe_divide(hits, hits + misses))

    p_high = F.col("in_high")
    score = _user_weighted_mean(F.col("log_likelihood"))
    return (
        points.withColumns(
            {"in_high": responsibility, "log_likelihood": log_likelihood}
        )
        .groupBy(*_GROUP_KEYS, "start")
        .agg(
            F.least(weighted_rate(1 - p_high), weighted_rate(p_high)).alias("low_rate"),
            F.greatest(weighted_rate(1 - p_high), weighted_rate(p_high)).alias(
                "high_rate"
            ),
            clip_probability(_user_weighted_mean(p_high)).alias("high_share"),
            score.alias("score"),
            (score - F.max("score")).alias("gain"),
        )
    )


def _observed_rate() -> Column:
    return F.col("hits") / (F.col("hits") + F.col("misses"))


def _user_weighted_mean(value: Column) -> Column:
    return F.sum(F.col("users") * value) / F.sum("users")


def _log_likelihood(rate: Column) -> Column:
    hits, misses = F.col("hits"), F.col("misses")
    hits_term = F.when(hits > 0, hits * F.log(rate)).otherwise(0.0)
    return hits_term + F.when(misses > 0, misses * F.log1p(-rate)).otherwise(0.0)
