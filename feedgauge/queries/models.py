"""Queries that fit models of user behavior and treatment effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.models import (
    clusters,
    ctr_forecast,
    mixture,
    returning,
    smoothing,
    uplift,
)
from feedgauge.period import Period
from feedgauge.queries.inputs import read_action_log, load_all_group_units
from feedgauge.queries.scope import DEFAULT_SCOPE, Scope
from feedgauge.sources.warehouse import ParquetWarehouse


def ctr_mixture_fit(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fit a two-component CTR mixture per group to detect a bimodal treatment response."""
    return mixture.fit_binomial_mixture(
        load_all_group_units(spark, folder, scope.test_period)
    )


def smoothing_prior_fit(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fit the best smoothing strength per group and compare it with the fixed value of 5."""
    fitted_df = smoothing.fit_smoothing(
        load_all_group_units(spark, folder, scope.test_period), usual=5
    )
    return fitted_df.withColumnRenamed("usual_score", "score_at_5")


def usage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments by views, likes, messages and active days."""
    return clusters.cluster_users(
        clusters.compute_user_usage(read_action_log(spark, folder))
    )


def return_prediction(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the next-week retention probability of each user active in the test week."""
    return returning.predict_retention(
        read_action_log(spark, folder), scope.last_week.first
    )


def user_ctr_prediction(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Predict the CTR of each of last week's viewers from earlier history."""
    warehouse = ParquetWarehouse(spark, folder)
    history_df = warehouse.feed(Period.before(scope.last_week.first))
    return ctr_forecast.forecast_ctr(history_df, warehouse.feed(scope.last_week))


def treatment_effect_model(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each user's CTR uplift from the tested ranking and recommend whom to treat."""
    return uplift.estimate_uplift(_load_user_features(spark, folder, scope))


def treatment_effect_check(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare predicted and observed uplift on held-out users."""
    return uplift.evaluate_uplift(_load_user_features(spark, folder, scope))


def _load_user_features(spark: SparkSession, folder: str, scope: Scope) -> DataFrame:
    warehouse = ParquetWarehouse(spark, folder)
    exposures_df = warehouse.table("feature_exposures")
    return uplift.build_uplift_features(
        warehouse.feed(), exposures_df, scope.pair, scope.test_period
    )
