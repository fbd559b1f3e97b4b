"""Check hypothesis tests, quantiles and distributions against worked examples and brute force."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge import Period
from feedgauge.experiments.buckets import build_bucket_table
from feedgauge.experiments.effects import linearization_tests, with_stopping_rule
from feedgauge.experiments.heterogeneity import compute_feature_interactions
from feedgauge.experiments.units import (
    Pair,
    assign_arms,
    with_linearized_likes,
    with_smoothed_ctr,
)
from feedgauge.primitives.reshape import unpivot_metrics
from feedgauge.stats.distributions import compute_box_plot_stats, compute_histogram
from feedgauge.stats.false_discovery import adjust_all, adjust_small_families
from feedgauge.stats.quantiles import exact_quantiles
from feedgauge.stats.rank_sum import mann_whitney_test
from feedgauge.stats.t_tests import student_test, welch_test
from tests.compare import assert_same_rows
from tests.rows import make_df, make_units_df

PAIR = Pair(1, 2)
CONTROL = [(1, 10), (2, 10), (4, 20), (3, 10), (5, 20)]
TREATMENT = [(3, 10), (8, 20), (2, 10), (5, 10), (18, 30), (4, 10)]

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
numbers = st.one_of(
    st.integers(-3, 3).map(float), st.floats(-1e9, 1e9), st.floats(1, 1.001)
)
samples = st.lists(numbers, min_size=1, max_size=40)
parametrize_adjustments = pytest.mark.parametrize(
    "adjust",
    [adjust_all, lambda tests_df: adjust_small_families(tests_df, [])],
    ids=["banded", "sorted"],
)


@pytest.fixture
def example(spark):
    smoothed_df = with_smoothed_ctr(
        make_units_df(spark, {1: CONTROL, 2: TREATMENT}), PAIR
    )
    return with_linearized_likes(assign_arms(smoothed_df, [PAIR]))


def make_two_sample_df(spark, control, treatment):
    rows = [(False, value) for value in control] + [
        (True, value) for value in treatment
    ]
    return make_df(spark, "treated boolean, value double", rows)


@pytest.mark.parametrize(
    "test, metric, expected",
    [
        (student_test, "ctr", (0.21, 0.4, -2.695003, 9, 0.024594)),
        (welch_test, "ctr", (0.21, 0.4, -2.853569, 7.784795, 0.021969)),
        (welch_test, "smoothed_ctr", (0.212, 0.418765, -4.333782, 7.491372, 0.002917)),
        (welch_test, "lin_likes", (0, 3.452381, -1.965824, 5.445779, 0.101791)),
    ],
)
def test_t_tests_match_worked_example(example, test, metric, expected):
    result_df = test(unpivot_metrics(example, [metric]))
    actual = result_df.select(
        "mean_control", "mean_treatment", "t", "df", "p_value"
    ).first()
    assert tuple(actual) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("test", [student_test, welch_test])
@pytest.mark.parametrize(
    "control, treatment",
    [([1.0], [2.0, 3.0]), ([None], [2.0, 3.0]), ([0.1] * 49, [0.7] * 93)],
)
def test_t_statistic_is_null_for_undersized_or_constant_samples(
    spark, test, control, treatment
):
    result = test(make_two_sample_df(spark, control, treatment).repartition(5)).first()
    assert (result.t, result.df, result.p_value, result.significant) == (None,) * 4


def test_mann_whitney_matches_worked_example(example):
    result = mann_whitney_test(unpivot_metrics(example, ["ctr"])).first()
    assert result.u == 3.5
    assert (result.z, result.p_value) == pytest.approx((2.036275, 0.041723), abs=1e-6)


@few_examples
@given(control=samples, treatment=samples)
def test_u_statistic_matches_brute_force_pair_count(spark, control, treatment):
    result = mann_whitney_test(
        make_two_sample_df(spark, [*control, None], treatment)
    ).first()
    assert result.u == sum((a > b) + (a == b) / 2 for a in control for b in treatment)
    assert (result.p_value is None) == (len({*control, *treatment}) == 1)


def test_mann_whitney_does_not_overflow_on_millions_of_ties(spark):
    samples_df = spark.range(6_000_000).select(
        (F.col("id") % 2 == 0).alias("treated"),
        (F.col("id") < 1_000).cast("double").alias("value"),
    )
    result = mann_whitney_test(samples_df).first()
    assert (result.u, result.p_value) == (3_000_000**2 / 2, 1.0)


@few_examples
@given(groups=st.fixed_dictionaries({None: samples, 1: samples, 2: samples}))
def test_quantiles_match_numpy(spark, groups):
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "q9": 0.9, "highest": 1}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "key int, value double", rows)
    actual = exact_quantiles(df, ["key"], probabilities).collect()
    assert {row.key: row.n for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *quantiles in actual:
        expected = np.quantile(groups[key], list(probabilities.values()))
        assert quantiles == pytest.approx(expected, abs=1e-6)


@parametrize_adjustments
def test_adjusted_p_values_match_worked_example(spark, adjust):
    p_values = [0.005, 0.03, 0.04, 0.05, 0.5, None]
    expected = zip(
        p_values, [0.025, 0.0625, 0.0625, 0.0625, 0.5, None], [True, *[False] * 4, None]
    )
    assert_same_rows(adjust(make_df(spark, "p_value double", zip(p_values))), expected)


@parametrize_adjustments
def test_adjusted_p_values_match_benjamini_hochberg_definition(spark, adjust):
    rng = np.random.default_rng(3)
    tied = rng.random(300).round(2)
    small = rng.random(900) ** 4
    p_values = sorted([0.0, 0.0, 1e-310, 1.0, *tied.tolist(), *small.tolist()])
    scaled = [p * len(p_values) / rank for rank, p in enumerate(p_values, start=1)]
    expected = [(p, min(scaled[index:])) for index, p in enumerate(p_values)]
    assert_same_rows(
        adjust(make_df(spark, "p_value double", zip(p_values))).drop("rejected"),
        expected,
    )


def test_histogram_last_bin_includes_maximum(example):
    histogram_df = compute_histogram(
        unpivot_metrics(example, ["views"]), "users", series=["exp_group"], bins=2
    )
    expected = [(1, 10.0, 3), (1, 20.0, 2), (2, 10.0, 4), (2, 20.0, 2)]
    assert_same_rows(histogram_df.select("exp_group", "bin_low", "users"), expected)


@pytest.mark.parametrize("bins", [None, 40])
def test_histogram_of_constant_values_has_one_bin(spark, bins):
    histogram_df = compute_histogram(
        make_two_sample_df(spark, [3.0, 3.0], [None]), "users", bins=bins
    )
    assert_same_rows(histogram_df, [(0, 1, 3.0, 0.0, 2)])


def test_box_plot_stats_match_worked_example(example):
    stats_df = compute_box_plot_stats(
        unpivot_metrics(example.where("treated"), ["likes"]), ["exp_group"]
    )
    assert_same_rows(stats_df, [(2, 6, 3.25, 4.5, 7.25, 2.0, 8.0, 1)])


def test_bucket_quantile_does_not_interpolate(spark):
    units_df = make_units_df(
        spark, {1: [(likes, 1) for likes in range(1, 11)] + [(5, 0)]}
    )
    assert_same_rows(build_bucket_table(units_df, buckets=1), [(1, 0, 11, 6.0, 10.0)])


def test_linearization_compares_t_statistics_when_p_values_underflow(spark):
    groups = {
        1: [(100, 1000), (101, 1000), (0, 5)] * 900,
        2: [(900, 1000), (901, 1000), (5, 5)] * 900,
    }
    arms_df = with_linearized_likes(assign_arms(make_units_df(spark, groups), [PAIR]))
    result = linearization_tests(arms_df, [PAIR]).first()
    assert (result.p_raw, result.p_linear) == (0, 0)
    assert result.p_fell == (abs(result.t_linear) > abs(result.t_raw))


def test_interaction_is_undefined_when_all_four_cells_are_constant(spark):
    units_df = make_units_df(
        spark, {1: [(1, 10)] * 3 + [(1, 3)] * 7, 2: [(7, 10)] * 3 + [(1, 7)] * 7}
    )
    exposure_rows = [("dark", user_id, True) for user_id in (0, 1, 2, 10, 11, 12)]
    exposures_df = make_df(
        spark, "feature string, user_id long, exposed boolean", exposure_rows
    )
    expected = [("dark", 6, 14, 0.6, 1 / 7 - 1 / 3, None, None)]
    assert_same_rows(
        compute_feature_interactions(units_df, exposures_df, PAIR), expected
    )


def test_stopping_rule_limits_false_positive_rate_to_five_percent(spark):
    week = Period.starting(date(2024, 1, 1), days=7)
    num_runs = 1_500
    num_users = 12
    likes = (
        np.random.default_rng(3)
        .binomial(40, 0.2, (7, num_runs, 2, num_users))
        .cumsum(axis=0)
    )
    day, run, arm, _ = (index.ravel() for index in np.indices(likes.shape))
    columns = {
        "through_date": np.array(week.dates(), "datetime64[D]")[day],
        "metric": run,
        "treated": arm == 1,
        "value": likes.ravel() / (40 * (day + 1)),
    }
    interim_tests_df = welch_test(
        spark.createDataFrame(pa.table(columns)), ["through_date", "metric"]
    )
    by_run = with_stopping_rule(interim_tests_df, week).toPandas().groupby("metric")
    assert (
        0.01
        < by_run.can_stop.any().mean()
        <= 0.05
        < 0.12
        < (by_run.p_value.min() < 0.05).mean()
    )
