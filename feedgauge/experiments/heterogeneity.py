"""Heterogeneous treatment effects by segment, quantile and feature exposure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import Pair, assign_arms, build_segment_units
from feedgauge.functions.arithmetic import safe_divide, sum_or_zero
from feedgauge.functions.probability import normal_two_sided
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.primitives.spread import join_summary
from feedgauge.sources.scratch import materialize
from feedgauge.stats.false_discovery import adjust_all
from feedgauge.stats.quantiles import exact_quantiles
from feedgauge.stats.t_tests import variance_of_mean, welch_test

SEGMENT_DIMENSIONS = ("os", "source", "country", "gender", "age")

_ARMS = {"control": False, "treatment": True}
_SUFFICIENT_STATS = ("n", "sum", "squares")


def run_segment_tests(
    feed: DataFrame, pair: Pair, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Run Welch's t-test on unit CTR in each segment, with multiple testing correction."""
    arms = assign_arms(build_segment_units(feed, pair, dimensions), [pair])
    results = welch_test(
        arms.withColumnRenamed("ctr", "value"), ["dimension", "dimension_value"]
    )
    return adjust_all(results.drop("mean_control", "mean_treatment", "significant"))


def compute_quantile_effects(
    units: DataFrame, pairs: Sequence[Pair], percentiles: Sequence[int]
) -> DataFrame:
    """Compute each percentile of unit CTR in both arms, and the difference, for each pair.

    A treatment that lowers the low quantiles and raises the high ones has a heterogeneous effect,
    even if the mean is unchanged.
    """
    ctr_values = assign_arms(units, pairs).withColumnRenamed("ctr", "value")
    probabilities = {str(percentile): percentile / 100 for percentile in percentiles}
    control, treatment = (
        F.max(F.when(F.col("treated") == treated, F.col("value")))
        for treated in _ARMS.values()
    )
    return (
        unpivot_metrics(
            exact_quantiles(ctr_values, ["pair", "treated"], probabilities),
            list(probabilities),
        )
        .withColumn("percent", F.col("metric").cast("int"))
        .groupBy("pair.control_group", "pair.treatment_group", "percent")
        .agg(
            control.alias("control_ctr"),
            treatment.alias("treatment_ctr"),
            (treatment - control).alias("shift"),
        )
    )


def get_user_exposures(exposures: DataFrame, cutoff_date: date) -> DataFrame:
    """Return one row per non-null feature and user in ``exposures``.

    ``exposed`` is true if the user had an exposure on or before ``cutoff_date``.
    """
    within_cutoff = F.col("exposed_at").cast("date") <= cutoff_date
    return (
        exposures.filter(F.col("feature").isNotNull())
        .groupBy("feature", "user_id")
        .agg((F.count_if(within_cutoff) > 0).alias("exposed"))
    )


def compute_feature_interactions(
    units: DataFrame, user_exposures: DataFrame, pair: Pair
) -> DataFrame:
    """Compute the treatment effect on mean CTR for exposed and unexposed units, and z-test the
    difference, for each feature in the output of ``get_user_exposures``.

    Statistics for unexposed units are derived by subtracting the exposed sums from the arm totals,
    which avoids a cross join of units and features.
    """
    viewers = materialize(
        assign_arms(units.filter(F.col("views") > 0), [pair]).select(
            "user_id", "treated", "ctr"
        )
    )
    ctr_counts = viewers.groupBy("treated", "ctr").agg(F.count("*").alias("all_units"))
    arm_totals = ctr_counts.agg(
        *(
            _aggregate_arm_stats("all_units", treated).alias(f"all_{arm}")
            for arm, treated in _ARMS.items()
        )
    )
    feature_stats = (
        user_exposures.join(viewers, "user_id", "left")
        .groupBy("feature", "treated", "ctr")
        .agg(F.count_if("exposed").alias("units"))
        .join(ctr_counts, ["treated", "ctr"], "left")
        .groupBy("feature")
        .agg(
            *(
                _aggregate_arm_stats("units", treated).alias(arm)
                for arm, treated in _ARMS.items()
            )
        )
    )

    cell_moments = {}
    for arm in _ARMS:
        exposed_stats, total_stats = F.col(arm), F.col(f"all_{arm}")
        cell_moments[f"exposed_{arm}"] = _compute_moments(
            *(exposed_stats[name] for name in _SUFFICIENT_STATS),
            exposed_stats["present"],
        )
        cell_moments[f"unexposed_{arm}"] = _compute_moments(
            *(total_stats[name] - exposed_stats[name] for name in _SUFFICIENT_STATS),
            total_stats["present"] - exposed_stats["exhausted"],
        )

    def sample_size(subgroup: str) -> Column:
        return F.col(f"{subgroup}_control.n") + F.col(f"{subgroup}_treatment.n")

    def effect(subgroup: str) -> Column:
        return F.col(f"{subgroup}_treatment.mean") - F.col(f"{subgroup}_control.mean")

    std_error = F.sqrt(sum(variance_of_mean(F.col(cell)) for cell in cell_moments))
    return (
        join_summary(feature_stats, arm_totals)
        .withColumns(cell_moments)
        .select(
            "feature",
            *(
                sample_size(subgroup).alias(f"n_{subgroup}")
                for subgroup in ("exposed", "unexposed")
            ),
            *(
                effect(subgroup).alias(f"effect_{subgroup}")
                for subgroup in ("exposed", "unexposed")
            ),
            safe_divide(effect("exposed") - effect("unexposed"), std_error).alias("z"),
        )
        .withColumn("p_value", normal_two_sided(F.col("z")))
    )


def _aggregate_arm_stats(count_col: str, treated: bool) -> Column:
    """Aggregate ``_SUFFICIENT_STATS`` for the subset of an arm's units counted by ``count_col``.

    ``present`` is the number of distinct CTRs that occur in the subset, and ``exhausted`` is the
    number that occur nowhere else in the arm.
    """
    count = F.col(count_col)
    ctr = F.col("ctr")
    in_arm = F.col("treated") == treated
    return F.struct(
        sum_or_zero(count, in_arm).alias("n"),
        sum_or_zero(count * ctr, in_arm).alias("sum"),
        sum_or_zero(count * ctr * ctr, in_arm).alias("squares"),
        F.count_if(in_arm & (count > 0)).alias("present"),
        F.count_if(in_arm & (count == F.col("all_units"))).alias("exhausted"),
    )


def _compute_moments(
    n: Column, total: Column, sum_squares: Column, distinct_count: Column
) -> Column:
    # Detect constant samples by distinct count, since rounding error in the sums can hide them.
    raw_variance = F.when(
        distinct_count > 1, (sum_squares - total * total / n) / (n - 1)
    )
    variance = F.when(n > 1, F.greatest(raw_variance, F.lit(0.0)))
    return F.struct(
        n.alias("n"), safe_divide(total, n).alias("mean"), variance.alias("variance")
    )
