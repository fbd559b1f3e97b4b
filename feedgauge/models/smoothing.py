"""Maximum-likelihood fit of the beta-binomial prior strength used to smooth user CTR."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import DEFAULT_SMOOTHING_ALPHA
from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.functions.probability import log_gamma
from feedgauge.models.trials import aggregate_trial_counts
from feedgauge.parallel import get_target_parallelism
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.primitives.spread import join_null_safe

WEAKEST, STRONGEST = 0.1, 10_000.0

# Adjacent grid values differ by under 3%, which lowers the best score by at most about 0.0001.
_GRID_STEPS = 400


def fit_smoothing(
    units: DataFrame, usual: float = DEFAULT_SMOOTHING_ALPHA
) -> DataFrame:
    """Grid search each group's best ``alpha`` and return it with its ``score``, along with the
    ``usual_score`` of the baseline alpha ``usual``.

    The score is the mean log-likelihood per unit under a prior centred on the group's CTR. It
    decomposes into one term each for hits, misses and views, so only the frequency of each count
    is needed, and all alphas are scored in one aggregation.
    """
    hits = F.col("hits")
    misses = F.col("misses")
    alpha = F.col("alpha")
    prior = F.col("prior_ctr")
    metric = F.col("metric")
    count = F.col("value")
    frequency = F.col("frequency")
    histogram = (
        unpivot_metrics(
            aggregate_trial_counts(units),
            {"hits": hits, "misses": misses, "views": hits + misses},
        )
        .groupBy("exp_group", metric, count)
        .agg(sum_or_zero("users").alias("frequency"))
    )
    pooled_ctr = sum_or_zero(frequency * count, metric == "hits") / sum_or_zero(
        frequency * count, metric == "views"
    )
    group_stats = histogram.groupBy("exp_group").agg(
        sum_or_zero(frequency, metric == "views").alias("users"),
        pooled_ctr.alias("prior_ctr"),
    )

    prior_fraction = (
        F.when(metric == "hits", prior)
        .when(metric == "misses", 1 - prior)
        .otherwise(1.0)
    )
    log_gamma_ratio = log_gamma(F.col("posterior")) - log_gamma(F.col("pseudo"))
    log_likelihood = F.sum(
        F.when(metric == "views", -frequency).otherwise(frequency) * F.col("term")
    )
    scores = (
        join_null_safe(histogram, group_stats, ["exp_group"])
        .repartition(get_target_parallelism(units.sparkSession), metric, count)
        .withColumn("alpha", F.explode(_alpha_grid(usual)))
        .withColumn("pseudo", F.when((prior > 0) & (prior < 1), alpha * prior_fraction))
        .withColumn("posterior", F.col("pseudo") + count)
        .withColumn("term", log_gamma_ratio)
        .groupBy(*group_stats.columns, alpha)
        .agg((log_likelihood / F.col("users")).alias("score"))
    )
    return scores.groupBy(*group_stats.columns).agg(
        F.max(F.when(alpha == usual, F.col("score"))).alias("usual_score"),
        F.max_by(alpha, "score").alias("alpha"),
        F.max("score").alias("score"),
    )


def _alpha_grid(usual: float) -> Column:
    log_step = math.log(STRONGEST / WEAKEST) / _GRID_STEPS
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(_GRID_STEPS - 1)),
        lambda i: WEAKEST * F.exp(i * log_step),
    )
    return F.array_union(grid, F.array(F.lit(STRONGEST), F.lit(float(usual))))
