"""Queries for randomization checks and treatment effect tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.experiments import (
    buckets,
    effects,
    heterogeneity,
    spillover,
    split_quality,
)
from feedgauge.experiments.registry import ExperimentRegistry, unit_days
from feedgauge.experiments.units import assign_arms, get_group_ids, build_unit_table
from feedgauge.plans import analyses
from feedgauge.queries.inputs import (
    read_action_log,
    read_logs,
    read_feed_log,
    load_all_group_units,
)
from feedgauge.queries.scope import DEFAULT_SCOPE, Scope
from feedgauge.sources.scratch import materialize, new_scratch_path
from feedgauge.sources.warehouse import ParquetWarehouse
from feedgauge.stats.bootstrap import bootstrap_ctr
from feedgauge.stats.subsamples import Subsamples


def aa_split_report(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report the false positive rate of A/A subsample tests and whether the split is valid."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "aa_report")
    return analyses.write_aa_report(
        warehouse, scope.aa_period, scope.aa_pair, output_path
    )["aa_verdict"]


def segment_users(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count distinct users in each A/A group by country, OS, source and gender."""
    return split_quality.compute_segment_sizes(
        read_feed_log(spark, folder, scope.aa_period), scope.aa_pair
    )


def segment_balance(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the A/A groups' user counts by country, OS, source and gender."""
    return split_quality.compare_segment_sizes(
        segment_users(spark, folder, scope), scope.aa_pair
    )


def aa_group_pair_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run Student's t-test on user CTR for every pair of groups in the A/A week."""
    return split_quality.compare_all_groups(
        load_all_group_units(spark, folder, scope.aa_period)
    )


def user_subsamples(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Draw 10,000 reproducible user subsamples from each A/A group."""
    return split_quality.list_subsamples(_draw_aa_subsamples(spark, folder, scope))


def aa_replicate_pvalues(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return raw and adjusted p-values for the 10,000 A/A subsample tests."""
    return split_quality.run_replicate_tests(_draw_aa_subsamples(spark, folder, scope))


def minimum_detectable_effect(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate minimum detectable effects for tests of one to seven days, using the A/A week."""
    return split_quality.compute_min_detectable_effects(
        read_feed_log(spark, folder), scope.aa_pair, scope.aa_period
    )


def ab_ctr_scorecard(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare control and treatment CTR using six methods."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "ab_report")
    report_tables = analyses.write_ab_report(
        warehouse, scope.test_period, scope.pair, output_path
    )
    return report_tables["ab_scorecard"]


def linearization_report(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report whether linearized likes give a lower p-value than raw CTR for each group pair."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "linearization")
    report_tables = analyses.write_linearization_report(
        warehouse, scope.test_period, scope.pairs, output_path
    )
    return report_tables["linearization_tests"]


def rank_sum_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run Mann-Whitney tests on user CTR, likes and views for each group pair."""
    return effects.run_mann_whitney_tests(
        _load_paired_units(spark, folder, scope), scope.pairs
    )


def bucket_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on the hash buckets' pooled CTR and 0.9 CTR quantile."""
    units_df = build_unit_table(
        read_feed_log(spark, folder, scope.test_period), scope.pair
    )
    return buckets.compare_buckets(buckets.build_bucket_table(units_df), scope.pair)


def poisson_bootstrap(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Generate 2,000 bootstrap replicates of global CTR for control and treatment."""
    units_df = build_unit_table(
        read_feed_log(spark, folder, scope.test_period), scope.pair
    )
    return bootstrap_ctr(assign_arms(units_df, [scope.pair]))


def global_ctr_interval(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute a confidence interval and p-value for the global CTR change without resampling."""
    return effects.compute_pooled_ctr_intervals(
        _load_paired_units(spark, folder, scope), scope.pairs
    )


def pre_period_adjusted_test(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run CUPED-adjusted A/B tests, using each user's CTR in the A/A week as the covariate."""
    feed_df = read_feed_log(spark, folder)
    units_df = build_unit_table(
        feed_df.filter(scope.test_period.holds()), get_group_ids(scope.pairs)
    )
    return effects.run_cuped_tests(
        units_df, feed_df.filter(scope.aa_period.holds()), scope.pairs
    )


def cumulative_daily_test(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Test cumulative CTR and linearized likes through each day of the test week."""
    return effects.run_cumulative_daily_tests(
        read_feed_log(spark, folder), scope.pair, scope.test_period
    )


def sequential_stopping_test(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag the days on which the experiment could stop without inflating the type I error rate."""
    daily_tests_df = cumulative_daily_test(spark, folder, scope)
    return effects.with_stopping_rule(daily_tests_df, scope.test_period)


def guardrail_metric_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Test the feed treatment's effect on active days, sessions, time in product and messages."""
    return effects.run_guardrail_tests(
        read_action_log(spark, folder, scope.test_period), scope.pair
    )


def segment_welch_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Test the treatment effect on CTR within each OS, source, country, gender and age segment."""
    return heterogeneity.run_segment_tests(
        read_feed_log(spark, folder, scope.test_period), scope.pair
    )


def ctr_quantile_shift(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute each treatment's shift in user CTR deciles, which reveals effects that cancel out."""
    deciles = range(10, 100, 10)
    return heterogeneity.compute_quantile_effects(
        _load_paired_units(spark, folder, scope), scope.pairs, deciles
    )


def feature_interaction_tests(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Test whether a concurrent feature rollout explains heterogeneous treatment effects."""
    warehouse = ParquetWarehouse(spark, folder)
    units_df = build_unit_table(warehouse.feed(scope.test_period), scope.pair)
    exposures_df = warehouse.table("feature_exposures")
    user_exposures_df = heterogeneity.get_user_exposures(
        exposures_df, scope.test_period.last
    )
    return heterogeneity.compute_feature_interactions(
        units_df, user_exposures_df, scope.pair
    )


def cross_group_messages(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count messages sent between experiment groups in the test week."""
    return spillover.count_messages_between_groups(
        *read_logs(spark, folder), scope.test_period
    )


def registry_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Test four user metrics for every registered experiment."""
    warehouse = ParquetWarehouse(spark, folder)
    return ExperimentRegistry(warehouse.table("experiments")).scorecard(
        unit_days(warehouse.feed())
    )


def experiment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count users in each arm who received another experiment's treatment on the same days."""
    warehouse = ParquetWarehouse(spark, folder)
    return ExperimentRegistry(warehouse.table("experiments")).overlaps(
        unit_days(warehouse.feed())
    )


def sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check every registered experiment for sample ratio mismatch and users in both arms."""
    warehouse = ParquetWarehouse(spark, folder)
    return ExperimentRegistry(warehouse.table("experiments")).sample_ratios(
        unit_days(warehouse.feed())
    )


def _load_paired_units(spark: SparkSession, folder: str, scope: Scope) -> DataFrame:
    return build_unit_table(
        read_feed_log(spark, folder, scope.test_period), get_group_ids(scope.pairs)
    )


def _draw_aa_subsamples(spark: SparkSession, folder: str, scope: Scope) -> Subsamples:
    units_df = build_unit_table(
        read_feed_log(spark, folder, scope.aa_period), scope.aa_pair
    )
    return split_quality.subsample_viewers(materialize(units_df), scope.aa_pair)
