"""Pre-experiment checks that the user split is balanced and has enough statistical power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.experiments.units import (
    Pair,
    assign_arms,
    build_cumulative_units,
    build_unit_table,
)
from feedgauge.functions.arithmetic import safe_divide
from feedgauge.period import Period
from feedgauge.primitives.reshape import (
    unpivot_dimensions,
    unpivot_metrics,
    add_placeholder_rows,
)
from feedgauge.primitives.spread import join_summary
from feedgauge.sources.scratch import materialize
from feedgauge.stats import SIGNIFICANCE_LEVEL
from feedgauge.stats.false_discovery import adjust_small_families
from feedgauge.stats.ordering import magnitude_band, with_banded_positions
from feedgauge.stats.subsamples import (
    REPLICATES,
    SAMPLE_SIZE,
    Subsamples,
    draw_subsamples,
)
from feedgauge.stats.t_tests import (
    arm_moments,
    compare_moments,
    moments,
    student,
    student_test,
    variance_of_mean,
)

BALANCE_DIMENSIONS = ("country", "os", "source", "gender")

# Sum of the normal quantiles for a two-sided 5% significance level and 80% power.
_MDE_FACTOR = 2.801585


def compute_segment_sizes(
    feed: DataFrame, pair: Pair, dimensions: Sequence[str] = BALANCE_DIMENSIONS
) -> DataFrame:
    """Count distinct ``users`` per group, dimension and value, regardless of action."""
    return count_segment_users(build_unit_table(feed, pair, dimensions), dimensions)


def count_segment_users(
    units: DataFrame, dimensions: Sequence[str] = BALANCE_DIMENSIONS
) -> DataFrame:
    """Like ``compute_segment_sizes``, but for a unit table already split by the dimensions."""
    # Repartition by user first so the unpivoted per-dimension rows are never shuffled.
    segments = unpivot_dimensions(units.repartition("user_id"), dimensions)
    return segments.groupBy("dimension", "dimension_value", "exp_group").agg(
        F.count_distinct("user_id").alias("users")
    )


def compare_segment_sizes(sizes: DataFrame, pair: Pair) -> DataFrame:
    """Return both groups' user counts per segment and the difference as a percent of their mean."""
    a, b = (
        F.max(F.when(F.col("exp_group") == group, F.col("users"))) for group in pair
    )
    return sizes.groupBy("dimension", "dimension_value").agg(
        a.alias("users_a"),
        b.alias("users_b"),
        ((a - b) / ((a + b) / 2) * 100).alias("difference"),
    )


def compare_all_groups(units: DataFrame) -> DataFrame:
    """Run Student's t-test on unit CTR for every pair of groups.

    Each group is first aggregated to three summary statistics, so only those are self-joined.
    """
    group_moments = units.groupBy("exp_group").agg(moments(F.col("ctr")).alias("ctr"))
    ranked = with_banded_positions(
        materialize(group_moments).withColumns(
            {"value": F.col("exp_group"), "weight": F.lit(1)}
        ),
        by=[],
        band=magnitude_band(F.col("value").cast("double")),
    )
    rank, max_rank = F.col("start"), F.col("n") - 1
    higher_rank = F.explode(F.when(rank < max_rank, F.sequence(rank + 1, max_rank)))
    paired = (
        ranked.select("exp_group", "ctr", higher_rank)
        .toDF("group_a", "control", "rank")
        .join(
            ranked.select("exp_group", "ctr", rank).toDF(
                "group_b", "treatment", "rank"
            ),
            "rank",
        )
        .select("group_a", "group_b", "control", "treatment")
    )
    return compare_moments(paired, student).withColumnsRenamed(
        {
            "n_control": "n_a",
            "n_treatment": "n_b",
            "mean_control": "mean_a",
            "mean_treatment": "mean_b",
        }
    )


def subsample_viewers(
    units: DataFrame,
    pair: Pair,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> Subsamples:
    """Draw subsamples from both groups, using only units with at least one view."""
    viewers = units.filter(F.col("views") > 0)
    arms = assign_arms(viewers, [pair]).select("treated", "exp_group", "user_id", "ctr")
    return draw_subsamples(arms, size, replicates, seed)


def list_subsamples(samples: Subsamples) -> DataFrame:
    """Return one row per group and replicate with its ``sample_size`` sorted ``user_ids``."""
    return samples.members.groupBy("exp_group", "replicate").agg(
        F.lit(samples.size).alias("sample_size"),
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
    )


def run_replicate_tests(samples: Subsamples) -> DataFrame:
    """Run Student's t-test on CTR per replicate and adjust the p-values across replicates."""
    values = add_placeholder_rows(
        samples.members.withColumnRenamed("ctr", "value"),
        replicate=F.sequence(F.lit(1), F.lit(samples.replicates)),
    )
    test_results = student_test(values, ["replicate"]).select(
        "replicate", F.lit(samples.size).alias("sample_size"), "t", "p_value"
    )
    return adjust_small_families(test_results, [])


def compute_false_positive_rates(test_results: DataFrame) -> DataFrame:
    """Return one row with the raw and adjusted percentage of significant replicates.

    ``test_results`` is the output of ``run_replicate_tests``. Each rate sets its alarm flag at 5%
    or more. A valid split has a raw rate near 5%, so ``alarm`` only warrants investigation, while
    ``alarm_adjusted`` suggests that the split is unreliable.
    """

    def false_positive_rate(p_value_col: str) -> Column:
        significant_count = F.count_if(F.col(p_value_col) < SIGNIFICANCE_LEVEL)
        return F.when(F.max("sample_size") >= 2, significant_count * 100 / F.count("*"))

    raw_fpr = false_positive_rate("p_value")
    adjusted_fpr = false_positive_rate("p_adjusted")
    return test_results.agg(
        F.max("sample_size").alias("sample_size"),
        raw_fpr.alias("fpr"),
        adjusted_fpr.alias("fpr_adjusted"),
        (raw_fpr >= SIGNIFICANCE_LEVEL * 100).alias("alarm"),
        (adjusted_fpr >= SIGNIFICANCE_LEVEL * 100).alias("alarm_adjusted"),
    )


def summarize_split_quality(
    units: DataFrame, pair: Pair, test_results: DataFrame
) -> DataFrame:
    """Return one row with each group's unit counts (all and with a CTR) and the false positive rates."""
    in_a, in_b = (F.col("exp_group") == group for group in pair)
    has_ctr = F.col("ctr").isNotNull()
    sizes = units.agg(
        F.count_if(in_a).alias("users_a"),
        F.count_if(in_b).alias("users_b"),
        F.count_if(in_a & has_ctr).alias("n_a"),
        F.count_if(in_b & has_ctr).alias("n_b"),
    )
    return join_summary(sizes, compute_false_positive_rates(test_results))


def compute_min_detectable_effects(
    feed: DataFrame, pair: Pair, period: Period
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) on CTR, likes and views per test duration."""
    arms = assign_arms(build_cumulative_units(feed, pair, period), [pair])
    padded_arms = add_placeholder_rows(arms, through_date=period.dates())
    values = unpivot_metrics(padded_arms, ["ctr", "likes", "views"])
    control = F.col("control")
    treatment = F.col("treatment")
    value = F.col("value")
    mde = _MDE_FACTOR * F.sqrt(variance_of_mean(control) + variance_of_mean(treatment))
    return (
        values.groupBy("through_date", "metric")
        .agg(*arm_moments(value), F.avg(value).alias("baseline"))
        .select(
            (F.datediff("through_date", F.lit(period.first)) + 1).alias("test_days"),
            "metric",
            control["n"].alias("n_a"),
            treatment["n"].alias("n_b"),
            "baseline",
            mde.alias("mde"),
            safe_divide(mde, "baseline").alias("relative_mde"),
        )
    )
