"""Validate bootstrap and A/A subsampling against brute-force resampling, and test their reports."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge import ParquetWarehouse, Period
from feedgauge.experiments import split_quality
from feedgauge.experiments.units import Pair, assign_arms
from feedgauge.plans import analyses
from feedgauge.queries import experiments, experiments_sql, shared_sql
from feedgauge.queries.scope import DEFAULT_SCOPE
from feedgauge.queries.shared_sql import AA_WEEK, TEST_WEEK
from feedgauge.stats.bootstrap import bootstrap_ctr, summarize_bootstrap
from feedgauge.stats.subsamples import draw_subsamples
from tests.compare import assert_matches_sql, assert_same_rows, query_duckdb
from tests.rows import feed_row, make_df, make_units_df

PAIR = Pair(1, 2)
DAY = Period.starting(date(2024, 1, 1), days=1)


def generate_points(seed: int, num_users: int, rate: float) -> list[tuple[int, int]]:
    rng = np.random.default_rng(seed)
    views = rng.geometric(0.15, num_users)
    return list(zip(rng.binomial(views, rate).tolist(), views.tolist()))


def make_feed_rows(groups: dict[int, list[tuple[int, int]]]) -> list[dict]:
    return [
        feed_row(10_000 * group + user_index, "2024-01-01", action, exp_group=group)
        for group, points in groups.items()
        for user_index, (likes, views) in enumerate(points)
        for action in ["like"] * likes + ["view"] * views
    ]


def ks_statistic(a, b) -> float:
    a, b = np.sort(a), np.sort(b)
    grid = np.concatenate([a, b]) + 1e-12
    return np.abs(
        np.searchsorted(a, grid) / len(a) - np.searchsorted(b, grid) / len(b)
    ).max()


def test_bootstrap_distribution_matches_per_user_poisson_weights(spark):
    groups = {
        1: generate_points(1, 300, 0.2) + [(3, 0), (0, 0)],
        2: generate_points(2, 300, 0.25) + [(10, 900)],
    }
    result = bootstrap_ctr(assign_arms(make_units_df(spark, groups), [PAIR])).toPandas()
    rng, expected = np.random.default_rng(5), {}
    for column, points in zip(("control_ctr", "treatment_ctr"), groups.values()):
        likes, views = (rng.poisson(1, (20_000, len(points))) @ np.array(points)).T
        expected[column] = likes / views
    expected["difference"] = expected["treatment_ctr"] - expected["control_ctr"]

    assert sorted(result.replicate) == list(range(1, 2_001))
    assert abs(np.corrcoef(result.control_ctr, result.treatment_ctr)[0, 1]) < 0.1
    for column, values in expected.items():
        assert ks_statistic(result[column], values) < 0.045


def test_bootstrap_depends_on_seed_not_row_order(spark):
    arms_df = assign_arms(
        make_units_df(
            spark, {1: generate_points(1, 50, 0.2), 2: generate_points(2, 50, 0.2)}
        ),
        [PAIR],
    )
    baseline = sorted(bootstrap_ctr(arms_df, 40, seed=-7).collect())
    assert (
        sorted(bootstrap_ctr(arms_df.repartition(5, "likes"), 40, seed=-7).collect())
        == baseline
    )
    assert sorted(bootstrap_ctr(arms_df, 40, seed=8).collect()) != baseline


def test_replicates_without_views_are_null(spark):
    result = bootstrap_ctr(
        assign_arms(make_units_df(spark, {1: [(1, 4)]}), [PAIR])
    ).toPandas()
    assert result.control_ctr.isna().mean() == pytest.approx(np.exp(-1), abs=0.04)
    assert set(result.control_ctr.dropna()) == {0.25}
    assert result.treatment_ctr.isna().all() and result.difference.isna().all()


def test_bootstrap_summary_of_known_differences(spark):
    replicates_df = make_df(
        spark, "difference double", zip([*map(float, range(-1, 200)), None])
    )
    assert_same_rows(summarize_bootstrap(replicates_df), [(4.0, 194.0, 6 / 202, True)])


def test_subsamples_are_uniform_and_independent_across_groups(spark):
    units_df = make_units_df(
        spark, {1: [(0, 1)] * 4 + [(9, 5_000), (3, 0)], 2: [(0, 1)] * 4, 3: [(1, 1)]}
    )
    samples = split_quality.subsample_viewers(units_df, PAIR, replicates=6_000)
    rows = (
        split_quality.list_subsamples(samples)
        .orderBy("replicate", "exp_group")
        .collect()
    )
    subsets = [tuple(row.user_ids) for row in rows]
    joint_counts = Counter(zip(subsets[::2], subsets[1::2]))

    assert {row.sample_size for row in rows} == {2}
    assert set(joint_counts) == set(
        product(combinations(range(5), 2), combinations(range(6, 10), 2))
    )
    assert 60 < min(joint_counts.values()) and max(joint_counts.values()) < 145


def test_subsamples_depend_on_seed_not_row_order_or_join_strategy(spark):
    arms_df = assign_arms(
        make_units_df(
            spark, {1: generate_points(1, 90, 0.2), 2: generate_points(2, 70, 0.2)}
        ),
        [PAIR],
    )

    def collect_members(df, **options):
        return sorted(draw_subsamples(df, 20, 15, **options).members.collect())

    baseline = collect_members(arms_df, seed=4)
    assert len(set(baseline)) == 2 * 20 * 15
    assert (
        collect_members(arms_df.repartition(5, "likes"), seed=4, broadcast_rows=0)
        == baseline
    )
    assert collect_members(arms_df, seed=5) != baseline


def test_replicate_t_statistics_match_brute_force_distribution(spark):
    groups = {1: generate_points(1, 120, 0.2), 2: generate_points(2, 100, 0.22)}
    samples = split_quality.subsample_viewers(
        make_units_df(spark, groups), PAIR, size=30
    )
    result = split_quality.run_replicate_tests(samples).toPandas()
    rng = np.random.default_rng(9)
    ctrs = [[likes / views for likes, views in points] for points in groups.values()]
    a, b = (
        rng.permuted(np.tile(group_ctrs, (40_000, 1)), axis=1)[:, :30]
        for group_ctrs in ctrs
    )
    t = (a.mean(1) - b.mean(1)) / np.sqrt((a.var(1, ddof=1) + b.var(1, ddof=1)) / 30)

    assert sorted(result.replicate) == list(range(1, 10_001))
    assert ks_statistic(result.t, t) < 0.02
    assert (result.p_adjusted >= result.p_value).all()


def test_p_value_equal_to_alpha_is_not_a_false_positive(spark):
    rows = zip(
        [500] * 5,
        [0.005, 0.03, 0.04, 0.05, None],
        [0.025, 0.0625, 0.0625, 0.0625, None],
    )
    tests_df = make_df(
        spark, "sample_size int, p_value double, p_adjusted double", rows
    )
    assert_same_rows(
        split_quality.compute_false_positive_rates(tests_df),
        [(500, 60.0, 20.0, True, True)],
    )


def test_aa_report_distinguishes_valid_and_biased_splits(warehouse_of, tmp_path):
    shared_points = generate_points(1, 1_100, 0.2)
    groups = {
        1: [*shared_points, (2, 0)],
        2: shared_points,
        3: generate_points(3, 1_100, 0.3),
    }
    warehouse = warehouse_of(feed_actions=make_feed_rows(groups))
    valid_report, biased_report = (
        analyses.write_aa_report(warehouse, DAY, pair, str(tmp_path), replicates=400)
        for pair in (PAIR, Pair(1, 3))
    )

    verdict = valid_report["aa_verdict"].first()
    assert verdict[:5] == (1_101, 1_100, 1_100, 1_100, 500)
    assert (verdict.alarm, verdict.alarm_adjusted) == (False, False)
    assert biased_report["aa_verdict"].first()[-4:] == (100.0, 100.0, True, True)
    assert_same_rows(
        valid_report["aa_p_value_histogram"].groupBy("bins").sum("tests"), [(100, 400)]
    )
    user_counts_df = valid_report["aa_ctr_histogram"].groupBy("exp_group").sum("users")
    assert_same_rows(user_counts_df, [(1, 1_100), (2, 1_100)])
    assert valid_report["aa_segment_users"].count() == 8
    assert_same_rows(
        valid_report["aa_segment_balance"].where("dimension = 'country'"),
        [("country", "Veldoria", 1_101, 1_100, 100 / 1_100.5)],
    )


def test_all_six_methods_detect_simulated_lift(warehouse_of, tmp_path):
    groups = {1: generate_points(1, 2_000, 0.2), 2: generate_points(2, 2_000, 0.25)}
    warehouse = warehouse_of(feed_actions=make_feed_rows(groups))
    outputs = analyses.write_ab_report(warehouse, DAY, PAIR, str(tmp_path))
    scorecard = {row.method: row for row in outputs["ab_scorecard"].collect()}

    assert [row.significant for row in scorecard.values()] == [True] * 6
    assert (
        0.03
        < scorecard["bootstrap"].ci_low
        < 0.05
        < scorecard["bootstrap"].ci_high
        < 0.07
    )
    assert_same_rows(
        outputs["ab_groups"].select("exp_group", "users"), [(1, 2_000), (2, 2_000)]
    )
    assert_same_rows(
        outputs["ab_bucket_histogram"].groupBy("bins").sum("buckets"), [(40, 100)]
    )
    assert (
        outputs["ab_bootstrap_histograms"].agg(F.sum("replicates")).first()[0]
        == 3 * 2_000
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_non_bootstrap_scorecard_rows_match_sql(spark, request, tables):
    folder = request.getfixturevalue(f"{tables}_folder")
    scorecard_df = experiments.ab_ctr_scorecard(spark, folder)
    exact_df = scorecard_df.where(
        "method <> 'bootstrap' AND coalesce(ci_low, ci_high, boot_p) IS NULL"
    )
    statement = experiments_sql.SCORECARD_WITHOUT_BOOTSTRAP
    assert_matches_sql(exact_df.drop("ci_low", "ci_high", "boot_p"), folder, statement)
    bootstrap_df = scorecard_df.where("method = 'bootstrap'")
    assert_same_rows(bootstrap_df.select("statistic", "p_value"), [(None, None)])


def test_linearization_histograms_count_every_control_user(
    spark, awkward_folder, tmp_path
):
    warehouse = ParquetWarehouse(spark, awkward_folder)
    outputs = analyses.write_linearization_report(
        warehouse, TEST_WEEK, DEFAULT_SCOPE.pairs, str(tmp_path)
    )
    histograms_df = outputs["linearization_histograms"]
    control_bins_df = histograms_df.where(
        "metric = 'lin_likes' AND exp_group = control_group"
    )
    assert_same_rows(
        control_bins_df.groupBy("control_group").sum("users"),
        outputs["linearization_tests"].select("control_group", "users_control"),
    )


def test_aa_queries_sample_eligible_users_consistently(spark, awkward_folder):
    statement = f"SELECT exp_group, user_id, ctr FROM {shared_sql.units_sql(AA_WEEK, 'IN (2, 3)')}"
    ctrs = {
        (group, user): ctr
        for group, user, ctr in query_duckdb(awkward_folder, statement).fetchall()
    }
    user_counts = Counter(group for group, _ in ctrs)
    viewer_counts = Counter(
        group for (group, _), ctr in ctrs.items() if ctr is not None
    )
    sample_size = min(viewer_counts.values()) // 2

    subsamples_df = experiments.user_subsamples(spark, awkward_folder).orderBy(
        "exp_group", "replicate"
    )
    sampled_ctrs = [
        [ctrs[row.exp_group, user] for user in row.user_ids]
        for row in subsamples_df.collect()
    ]
    a, b = np.array(sampled_ctrs).reshape(2, 10_000, sample_size)
    has_variance = (np.ptp(a, axis=1) > 0) | (np.ptp(b, axis=1) > 0)
    a, b = a[has_variance], b[has_variance]
    t = (a.mean(1) - b.mean(1)) / np.sqrt(
        (a.var(1, ddof=1) + b.var(1, ddof=1)) / sample_size
    )

    tests = (
        experiments.aa_replicate_pvalues(spark, awkward_folder)
        .orderBy("replicate")
        .toPandas()
    )
    assert (tests.t.notna() == has_variance).all() and np.allclose(tests.t.dropna(), t)
    fpr = int((tests.p_value < 0.05).sum()) / 100
    verdict = experiments.aa_split_report(spark, awkward_folder).first()
    assert verdict[:6] == (
        user_counts[2],
        user_counts[3],
        viewer_counts[2],
        viewer_counts[3],
        sample_size,
        fpr,
    )


def test_resampling_handles_empty_tables(spark, empty_folder):
    assert_same_rows(
        experiments.aa_split_report(spark, empty_folder), [(0,) * 5 + (None,) * 4]
    )
    assert experiments.user_subsamples(spark, empty_folder).isEmpty()
    assert_same_rows(
        experiments.aa_replicate_pvalues(spark, empty_folder),
        [(replicate, 0, None, None, None, None) for replicate in range(1, 10_001)],
    )
    assert_same_rows(
        experiments.poisson_bootstrap(spark, empty_folder),
        [(replicate, None, None, None) for replicate in range(1, 2_001)],
    )
