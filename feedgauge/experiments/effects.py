"""Hypothesis tests for the overall treatment effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.experiments.units import (
    Pair,
    assign_arms,
    build_cumulative_units,
    get_group_ids,
    add_pair_placeholders,
    with_group_ctr,
    with_linearized_likes,
)
from feedgauge.functions.actions import ctr, like_and_view_counts
from feedgauge.functions.arithmetic import safe_divide, sum_or_zero, totals
from feedgauge.functions.probability import normal_two_sided, t_two_sided_p_value
from feedgauge.operators.sessions import aggregate_user_day_sessions
from feedgauge.period import Period
from feedgauge.primitives.reshape import unpivot_metrics, add_placeholder_rows
from feedgauge.primitives.spread import join_summary
from feedgauge.sources.scratch import materialize
from feedgauge.stats import SIGNIFICANCE_LEVEL
from feedgauge.stats.rank_sum import mann_whitney_test
from feedgauge.stats.t_tests import arm_moments, welch, welch_test

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.959964

# P-values below this are too close to floating-point underflow to compare reliably.
_MIN_P_VALUE = 1e-300


def run_mann_whitney_tests(
    units: DataFrame,
    pairs: Sequence[Pair],
    metrics: Sequence[str] = ("ctr", "likes", "views"),
) -> DataFrame:
    """Run the Mann-Whitney U test for each pair and metric."""
    values = unpivot_metrics(
        add_pair_placeholders(assign_arms(units, pairs), pairs), metrics
    )
    return (
        mann_whitney_test(values, ["pair", "metric"]).select("pair.*", "*").drop("pair")
    )


def linearization_tests(linearized: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Run Welch's t-test on raw CTR and linearized likes per pair, flagging p-value decreases."""
    results = _compare_ctr_with_variant(
        linearized, pairs, "control_ctr", "linear", F.col("lin_likes")
    )
    p_raw = F.col("p_raw")
    p_linear = F.col("p_linear")
    both_underflow = (p_raw < _MIN_P_VALUE) & (p_linear < _MIN_P_VALUE)
    return results.withColumns(
        {
            "significant_raw": p_raw < SIGNIFICANCE_LEVEL,
            "significant_linear": p_linear < SIGNIFICANCE_LEVEL,
            "p_fell": F.when(
                both_underflow, F.abs("t_linear") > F.abs("t_raw")
            ).otherwise(p_linear < p_raw),
        }
    )


def run_cuped_tests(
    units: DataFrame, pre_period_feed: DataFrame, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's t-test on raw and CUPED-adjusted CTR for each pair.

    Uses the regression adjustment of Deng, Xu, Kohavi and Walker (2013), with pre-period CTR as
    the covariate. Users without pre-period views keep their unadjusted CTR.
    """
    x, y = F.col("earlier_ctr"), F.col("ctr")
    pre_period_counts = pre_period_feed.groupBy("user_id").agg(*like_and_view_counts())
    viewers = materialize(
        units.filter(y.isNotNull())
        .join(
            pre_period_counts.select("user_id", ctr().alias("earlier_ctr")),
            "user_id",
            "left",
        )
        .select("exp_group", x, y)
    )
    arms = assign_arms(viewers, pairs)
    cuped_params = arms.groupBy("pair").agg(
        F.when(
            F.min(x) < F.max(x), safe_divide(F.covar_samp(x, y), F.var_samp(x))
        ).alias("theta"),
        F.avg(x).alias("earlier_mean"),
    )
    adjusted_ctr = F.coalesce(y - F.col("theta") * (x - F.col("earlier_mean")), y)
    return (
        _compare_ctr_with_variant(
            join_summary(arms, cuped_params, ["pair"]),
            pairs,
            "theta",
            "adjusted",
            adjusted_ctr,
        )
        .withColumnsRenamed(
            {"users_control": "n_control", "users_treatment": "n_treatment"}
        )
        .fillna(0.0, ["theta"])
    )


def compute_pooled_ctr_intervals(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the pooled CTR difference and its 95% confidence interval for each pair.

    The variance is estimated by the delta method, with the user as the randomization unit.
    """
    residual = F.col("likes") - F.col("global_ctr") * F.col("views")

    def arm_ctr(in_arm: Column) -> Column:
        return F.max(F.when(in_arm, F.col("global_ctr")))

    def arm_variance(in_arm: Column) -> Column:
        n = F.count_if(in_arm)
        views = sum_or_zero("views", in_arm).cast("double")
        return safe_divide(
            safe_divide(n, n - 1) * F.sum(F.when(in_arm, residual * residual)),
            views * views,
        )

    is_control = ~F.col("treated")
    is_treatment = F.col("treated")
    arms = assign_arms(with_group_ctr(units, get_group_ids(pairs)), pairs)
    estimates = (
        add_pair_placeholders(arms, pairs)
        .groupBy("pair.control_group", "pair.treatment_group")
        .agg(
            arm_ctr(is_control).alias("control_ctr"),
            arm_ctr(is_treatment).alias("treatment_ctr"),
            (arm_ctr(is_treatment) - arm_ctr(is_control)).alias("difference"),
            F.sqrt(arm_variance(is_control) + arm_variance(is_treatment)).alias(
                "std_error"
            ),
        )
    )
    difference = F.col("difference")
    std_error = F.col("std_error")
    return estimates.withColumns(
        {
            "ci_low": difference - _Z_95 * std_error,
            "ci_high": difference + _Z_95 * std_error,
            "p_value": normal_two_sided(safe_divide(difference, std_error)),
        }
    )


def run_cumulative_daily_tests(
    feed: DataFrame, pair: Pair, period: Period
) -> DataFrame:
    """Run Welch's t-test on cumulative CTR and linearized likes as of each day in the period.

    The p-values are not corrected for repeated testing; use ``with_stopping_rule`` for that.
    """
    arms = assign_arms(build_cumulative_units(feed, pair, period), [pair])
    linearized = with_linearized_likes(arms, ["through_date"])
    with_all_dates = add_placeholder_rows(linearized, through_date=period.dates())
    values = unpivot_metrics(with_all_dates, ["ctr", "lin_likes"])
    return welch_test(values, ["through_date", "metric"]).select(
        "through_date", "metric", "n_control", "n_treatment", "t", "p_value"
    )


def with_stopping_rule(daily_results: DataFrame, period: Period) -> DataFrame:
    """Add an early stopping rule to the output of ``run_cumulative_daily_tests``.

    The 5% alpha is allocated over the period by the O'Brien-Fleming spending function (Lan and
    DeMets, 1983), and each day is tested at its alpha increment, ``threshold``. This controls the
    overall type I error rate regardless of the correlation between interim analyses. ``can_stop``
    is true from the first significant day onward.
    """

    def cumulative_alpha(elapsed_days: Column) -> Column:
        z = _Z_95 * F.sqrt(safe_divide(F.lit(len(period.dates())), elapsed_days))
        return F.coalesce(normal_two_sided(z), F.lit(0.0))

    elapsed_days = F.datediff("through_date", F.lit(period.first)) + 1
    num_significant = F.count_if(F.col("p_value") < F.col("threshold"))
    return daily_results.withColumn(
        "threshold", cumulative_alpha(elapsed_days) - cumulative_alpha(elapsed_days - 1)
    ).withColumn(
        "can_stop",
        num_significant.over(Window.partitionBy("metric").orderBy("through_date")) > 0,
    )


def run_guardrail_tests(actions: DataFrame, pair: Pair) -> DataFrame:
    """Run Welch's t-test on active days, sessions, active seconds and messages sent.

    Each unit includes all of its user's actions from both logs. Group membership is computed in
    the same aggregation as the sessions to avoid a second scan and a join.
    """
    group_by_count_col = {f"rows_{arm}": group for arm, group in pair._asdict().items()}
    count_conditions = {
        "messages_sent": F.col("receiver_id").isNotNull(),
        **{
            name: F.col("exp_group") == group
            for name, group in group_by_count_col.items()
        },
    }
    user_metrics = (
        aggregate_user_day_sessions(actions, count_conditions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            sum_or_zero("active_seconds").alias("seconds"),
            *totals("sessions", *count_conditions),
        )
    )
    user_groups = [
        F.when(F.col(name) > 0, group) for name, group in group_by_count_col.items()
    ]
    units = user_metrics.withColumn(
        "exp_group", F.explode(F.array_distinct(F.array(*user_groups)))
    )
    values = unpivot_metrics(
        add_pair_placeholders(assign_arms(units, [pair]), [pair]),
        ["active_days", "sessions", "seconds", "messages_sent"],
    )
    return welch_test(values, ["metric"]).drop("df", "significant")


def _compare_ctr_with_variant(
    arms: DataFrame,
    pairs: Sequence[Pair],
    param_col: str,
    variant_name: str,
    variant_expr: Column,
) -> DataFrame:
    """Run Welch's t-test on raw CTR and on a more sensitive variant of it. Return one row per pair
    with user counts, the per-pair ``param_col``, and both t-statistics and p-values."""
    variants = {"raw": F.col("ctr"), variant_name: variant_expr}
    results = (
        add_pair_placeholders(arms, pairs)
        .groupBy("pair.control_group", "pair.treatment_group")
        .agg(
            F.count_if(~F.col("treated")).alias("users_control"),
            F.count_if("treated").alias("users_treatment"),
            F.max(param_col).alias(param_col),
            *(
                F.struct(*arm_moments(column)).alias(name)
                for name, column in variants.items()
            ),
        )
    )
    for name in variants:
        t, dof = welch(F.col(f"{name}.control"), F.col(f"{name}.treatment"))
        results = (
            results.withColumns({f"t_{name}": t, "df": dof})
            .withColumn(
                f"p_{name}", t_two_sided_p_value(F.col(f"t_{name}"), F.col("df"))
            )
            .drop(name, "df")
        )
    return results
