"""Validate fitted models against brute-force search and held-out data."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedgauge import Period
from feedgauge.experiments.units import Pair
from feedgauge.models.clusters import USAGE_COLUMNS, cluster_users
from feedgauge.models.ctr_forecast import forecast_ctr
from feedgauge.models.mixture import fit_binomial_mixture
from feedgauge.models.returning import predict_retention
from feedgauge.models.smoothing import fit_smoothing
from feedgauge.models.uplift import build_uplift_features, estimate_uplift
from feedgauge.queries import models, models_sql
from feedgauge.queries.inputs import read_action_log, read_feed_log
from feedgauge.queries.shared_sql import LAST_WEEK, TEST_WEEK
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import feed_row, make_df, make_units_df


def generate_mixture_points(
    seed: int, num_users: int, rates: list[float], mean_views: int
) -> list:
    rng = np.random.default_rng(seed)
    views = rng.geometric(1 / mean_views, num_users)
    return list(zip(rng.binomial(views, rng.choice(rates, num_users)), views))


GROUPS = {
    0: generate_mixture_points(0, 300, [0.1, 0.1, 0.3], 60),
    1: generate_mixture_points(1, 200, [0.2], 30) + [(7, 0), (9, 2)],
    2: generate_mixture_points(2, 150, [0.1, 0.2, 0.3], 40) + [(60_000, 3_000_000)],
    3: generate_mixture_points(3, 120, [0.02, 0.3, 0.6, 0.9], 2_000),
    4: [(0, 50), (50, 50), (0, 3)],
    5: [(1, 4)],
    6: [(0, 5), (0, 9)],
    7: [(5, 5), (12, 9)],
}


def successes_and_failures(group: int) -> tuple[np.ndarray, np.ndarray]:
    likes, views = np.array([point for point in GROUPS[group] if point[1] > 0], float).T
    return np.minimum(likes, views), views - np.minimum(likes, views)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_binomial_mixture_likelihood_matches_grid_search(spark):
    fits = fit_binomial_mixture(make_units_df(spark, {**GROUPS, 8: [(3, 0)]})).collect()
    assert sorted(fit.exp_group for fit in fits) == list(GROUPS)
    for fit in fits:
        successes, failures = successes_and_failures(fit.exp_group)

        def log_likelihood(rate):
            rate = np.clip(rate, 1e-15, 1 - 1e-15)
            return successes * np.log(rate) + failures * np.log1p(-rate)

        def score(low_rate, high_rate, share):
            low_component = np.log1p(-share) + log_likelihood(low_rate)
            return np.logaddexp(
                low_component, np.log(share) + log_likelihood(high_rate)
            ).mean(-1)

        rates, shares = np.linspace(0, 1, 101)[:, None], (0.01, 0.1, 0.25, 0.35, 0.5)
        best_grid_score = max(
            score(rates[:, None], rates, share).max() for share in shares
        )
        single_rate = successes.sum() / (successes + failures).sum()
        assert fit.users == len(successes) and 0 <= fit.low_rate <= fit.high_rate <= 1
        assert fit.single_score == pytest.approx(log_likelihood(single_rate).mean())
        assert fit.score == pytest.approx(
            score(fit.low_rate, fit.high_rate, fit.high_share)
        )
        assert fit.score >= best_grid_score - 0.001


def test_smoothing_likelihood_matches_grid_search(spark):
    log_gamma = np.vectorize(math.lgamma)

    def log_beta(a, b):
        return log_gamma(a) + log_gamma(b) - log_gamma(a + b)

    fits = fit_smoothing(make_units_df(spark, GROUPS)).collect()
    assert sorted(fit.exp_group for fit in fits) == list(GROUPS)
    for fit in fits:
        successes, failures = successes_and_failures(fit.exp_group)
        prior = successes.sum() / (successes + failures).sum()

        def score(alpha):
            a, b = alpha * prior, alpha * (1 - prior)
            return (log_beta(successes + a, failures + b) - log_beta(a, b)).mean()

        assert (fit.users, fit.prior_ctr) == (len(successes), pytest.approx(prior))
        if prior in (0, 1):
            assert (fit.usual_score, fit.alpha, fit.score) == (None, None, None)
        else:
            assert 0.1 <= fit.alpha <= 10_000
            assert fit.usual_score == pytest.approx(score(5), rel=1e-9)
            assert fit.score == pytest.approx(score(fit.alpha), rel=1e-9)
            assert fit.score >= max(map(score, np.geomspace(0.1, 10_000, 700))) - 0.0002


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, request, tables):
    result = models.usage_clusters(
        spark, request.getfixturevalue(f"{tables}_folder")
    ).toPandas()
    log_usage = np.log1p(result[list(USAGE_COLUMNS)].to_numpy())
    points = (log_usage - log_usage.mean(0)) / log_usage.std(0)
    labels = result.cluster_id.to_numpy()

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(-1)

    def compute_centroids(assignments):
        return [
            points[assignments == label].mean(0) for label in np.unique(assignments)
        ]

    def kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 4)
        for _ in range(40):
            centroids = compute_centroids(squared_distances(centroids).argmin(1))
        return squared_distances(centroids).min(1).sum()

    distances = squared_distances(compute_centroids(labels))
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(
        map(kmeans_inertia, range(30))
    )


def test_cluster_usage_features_match_sql(spark, awkward_folder):
    clustered_df = models.usage_clusters(spark, awkward_folder)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), awkward_folder, models_sql.USER_USAGE
    )


@pytest.mark.parametrize(
    "views, clusters", [([5, 5, 5], [0, 0, 0]), ([90, 5, 5], [1, 0, 0])]
)
def test_fewer_distinct_users_than_clusters(spark, views, clusters):
    schema = "user_id long, views long, likes long, messages long, active_days int"
    usage_df = make_df(
        spark,
        schema,
        [(user_id, count, 0, 0, 1) for user_id, count in enumerate(views)],
    )
    assert [
        row.cluster_id for row in sorted(cluster_users(usage_df).collect())
    ] == clusters


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_retention_model_matches_or_beats_baselines_on_holdout_week(
    spark, request, tables
):
    result = models.return_prediction(
        spark, request.getfixturevalue(f"{tables}_folder")
    ).toPandas()
    baseline_auc = area_under_curve(result.active_days, result.returned)
    assert area_under_curve(result.probability, result.returned) >= baseline_auc
    assert ((result.probability - result.returned) ** 2).mean() < result.returned.var(
        ddof=0
    )


def test_retention_prediction_does_not_leak_future_data(spark, awkward_folder):
    actions_df = read_action_log(spark, awkward_folder)
    with_future = predict_retention(actions_df, LAST_WEEK.first)
    past_only = predict_retention(
        actions_df.where(Period.before(LAST_WEEK.first).holds()), LAST_WEEK.first
    )
    assert sorted(with_future.drop("returned").collect()) == sorted(
        past_only.drop("returned").collect()
    )

    active_days = F.count_distinct(F.when(TEST_WEEK.holds(), F.col("event_date")))
    expected_df = actions_df.groupBy("user_id").agg(
        active_days.alias("days"), F.bool_or(LAST_WEEK.holds())
    )
    assert_same_rows(with_future.drop("probability"), expected_df.where("days > 0"))


def test_retention_prediction_without_training_week(spark, awkward_folder):
    actions_df = read_action_log(spark, awkward_folder, Period(first=TEST_WEEK.first))
    result = (
        predict_retention(actions_df, LAST_WEEK.first).orderBy("active_days").toPandas()
    )
    assert (
        result.probability.between(0, 1).all()
        and result.probability.is_monotonic_increasing
    )


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_ctr_forecast_beats_fixed_smoothing_on_holdout_week(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    result = models.user_ctr_prediction(spark, folder).toPandas()
    model_mse, baseline_mse = (
        np.average(
            (result[column] - result.likes / result.views) ** 2, weights=result.views
        )
        for column in ("predicted_ctr", "baseline_ctr")
    )
    assert model_mse < 0.95 * baseline_mse


def test_ctr_forecast_does_not_leak_target_data(spark, awkward_folder):
    history_df = read_feed_log(spark, awkward_folder, Period.before(LAST_WEEK.first))
    target_df = read_feed_log(spark, awkward_folder, LAST_WEEK)
    altered_df = target_df.where("action = 'view'").withColumns(
        {"age": F.lit(99), "source": F.lit("tv")}
    )
    forecast_df = forecast_ctr(history_df, target_df).drop("likes")
    altered_forecast_df = forecast_ctr(
        history_df.repartition(5, "user_id"), altered_df
    ).drop("likes")
    assert sorted(forecast_df.collect()) == sorted(altered_forecast_df.collect())
    assert forecast_df.toPandas().predicted_ctr.between(0, 1).all()


def test_ctr_forecast_baseline_matches_sql(spark, awkward_folder):
    forecast_df = models.user_ctr_prediction(spark, awkward_folder)
    assert_matches_sql(
        forecast_df.drop("predicted_ctr"), awkward_folder, models_sql.BASELINE_CTR
    )


@pytest.mark.parametrize(
    "actions, known, new",
    [
        (["like"], (None, None), (None, None)),
        (["like", "like", "view"], (2.0, 1.0), (2.0, 1.0)),
        (["like", "view", "view"], (0.5, 0.5), (0.5, 0.5)),
    ],
)
def test_ctr_forecast_with_minimal_history(warehouse_of, actions, known, new):
    history = warehouse_of(
        feed_actions=[feed_row(1, "2024-01-01", action) for action in actions]
    )
    target = warehouse_of(
        feed_actions=[feed_row(1, "2024-01-09"), feed_row(2, "2024-01-09")]
    )
    result = forecast_ctr(history.feed(), target.feed())
    assert_same_rows(result, [(1, 0, 1, *known), (2, 0, 1, *new)])


def test_uplift_is_recovered_for_users_outside_the_experiment(warehouse_of):
    rng = np.random.default_rng(1)
    feed_rows = []
    exposure_rows = []
    true_effects = {}
    for user_id in range(1_500):
        group = user_id % 3
        is_exposed = rng.random() < 0.4
        is_young = rng.random() < 0.5
        true_effects[user_id] = (0.12 if is_exposed else -0.1) + 0.04 * is_young
        base_rate = rng.uniform(0.15, 0.3)
        experiment_rate = base_rate + true_effects[user_id] * (group == 2)
        for day, rate in (("2024-01-01", base_rate), ("2024-01-09", experiment_rate)):
            for action in ["view"] * 20 + ["like"] * rng.binomial(20, rate):
                feed_rows.append(
                    feed_row(
                        user_id,
                        day,
                        action,
                        exp_group=group,
                        age=18 if is_young else None,
                    )
                )
        exposed_at = datetime(2024, 1, 2 if is_exposed else 20)
        exposure_rows.append(
            dict(user_id=user_id, feature="dark", exposed_at=exposed_at)
        )
    warehouse = warehouse_of(feed_actions=feed_rows, feature_exposures=exposure_rows)
    week = Period.starting(date(2024, 1, 8), days=7)

    exposures_df = warehouse.table("feature_exposures")
    result = estimate_uplift(
        build_uplift_features(warehouse.feed(), exposures_df, Pair(1, 2), week)
    )
    unassigned_users = result.where("arm IS NULL").toPandas()
    expected = unassigned_users.user_id.map(true_effects)
    assert len(unassigned_users) == 500
    assert (unassigned_users.effect - expected).abs().mean() < 0.02
    assert (unassigned_users.recommended == (expected > 0)).all()


def test_uplift_detects_rare_feature_among_high_cardinality_traits(spark):
    def make_user_row(user_id: int) -> tuple:
        is_exposed = user_id % 997 < 1
        is_treated = user_id // 1_200 % 2 == 1
        traits = [f"country={user_id % 1_200}", *["feature=rare"] * is_exposed]
        views, arm = ((0, 500), "treatment") if is_treated else ((500, 0), "control")
        return (
            user_id,
            traits,
            0,
            0,
            *views,
            arm,
            0.2 + is_treated * (0.2 if is_exposed else -0.02),
        )

    count_fields = "earlier_likes long, earlier_views long, control_views long, treatment_views long"
    schema = f"user_id long, traits array<string>, {count_fields}, arm string, observed_ctr double"
    rows = [
        make_user_row(user_id)
        for user_id in range(96_000)
        if user_id % 997 or user_id < 60_000
    ]
    result = estimate_uplift(make_df(spark, schema, rows)).toPandas()
    is_exposed = result.user_id % 997 == 0
    assert (result.recommended == is_exposed).all() and result.effect[
        is_exposed
    ].min() > 0.1


def test_binomial_mixture_separates_close_rates(spark):
    true_params = [
        (2_000, 0.0001, 0.001),
        (20_000, 0.0002, 0.0012),
        (1_000_000, 0.200, 0.201),
    ]
    rng = np.random.default_rng(0)
    likes = [rng.binomial(views, rates * 200) for views, *rates in true_params]
    points = {
        group: [(n, true_params[group][0]) for n in counts]
        for group, counts in enumerate(likes)
    }
    for fit in fit_binomial_mixture(make_units_df(spark, points)).collect():
        (views, *rates), successes = true_params[fit.exp_group], likes[fit.exp_group]
        log_likelihoods = [
            successes * np.log(rate) + (views - successes) * np.log1p(-rate)
            for rate in rates
        ]
        assert fit.score >= np.logaddexp(*log_likelihoods).mean() + np.log(0.5) - 0.001


def test_predicted_effects_match_observed_for_held_out_users(spark, large_folder):
    not_recommended, recommended = sorted(
        models.treatment_effect_check(spark, large_folder).collect()
    )
    assert not_recommended.observed_effect < 0 < recommended.observed_effect
    for segment in (not_recommended, recommended):
        assert segment.observed_effect == pytest.approx(
            segment.predicted_effect, abs=0.04
        )
        assert segment.p_value < 0.01


@pytest.mark.parametrize(
    "query",
    [
        models.ctr_mixture_fit,
        models.smoothing_prior_fit,
        models.usage_clusters,
        models.return_prediction,
        models.user_ctr_prediction,
        models.treatment_effect_model,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder, query
):
    result = query(spark, awkward_folder).drop("arm", "observed_ctr").toPandas()
    assert len(result) > 0 and result.iloc[:, 0].is_unique
    # The fit is undefined only for groups whose prior CTR is exactly 0 or 1.
    is_defined = ~result.prior_ctr.isin([0, 1]) if "prior_ctr" in result else True
    assert (np.isfinite(result.astype(float)).all(axis=1) == is_defined).all()
    assert query(spark, empty_folder).collect() == []
