"""Tests for the primitives that mitigate data skew and for physical query plans."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedgauge import ParquetWarehouse
from feedgauge.experiments.registry import ExperimentRegistry, unit_days
from feedgauge.operators import sessions
from feedgauge.primitives.as_of import match_as_of
from feedgauge.primitives.components import with_connected_components
from feedgauge.primitives.spread import repeat_rows
from feedgauge.queries import (
    experiments,
    experiments_sql,
    groups,
    loads,
    models,
    product,
    product_sql,
)
from feedgauge.queries.inputs import read_action_log
from feedgauge.queries.shared_sql import LAST_WEEK
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_df


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_repeated_rows_are_indexed_and_spread_across_partitions(spark):
    df = make_df(spark, "key int, copies long", [(1, 2_000_000), (2, 1)])
    repeated_df = repeat_rows(df, "copies", ["key"])
    stats_df = repeated_df.groupBy("key").agg(
        F.count("*"), F.min("copy"), F.sum("copy")
    )
    assert_same_rows(stats_df, [(1, 2_000_000, 0, sum(range(2_000_000))), (2, 1, 0, 0)])
    assert max(count_rows_per_partition(repeated_df)) < 1_500_000


@pytest.mark.parametrize(
    "operator", [sessions.flag_session_starts, sessions.list_sessions]
)
def test_duplicate_events_are_expanded_across_partitions(spark, operator):
    time = F.lit("2024-01-01 10:00:00").cast("timestamp_ntz")
    skewed_df = spark.range(1_000_000).withColumns(
        dict(
            user_id=F.lit(1),
            time=time,
            event_date=time.cast("date"),
            action=F.lit("view"),
        )
    )
    partition_sizes = count_rows_per_partition(operator(skewed_df))
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 800_000


def test_preaggregating_duplicate_actions_preserves_sessions(spark, awkward_folder):
    actions_df = read_action_log(spark, awkward_folder)
    sessions_df = sessions.list_sessions(actions_df)
    flagged_df = sessions.flag_session_starts(actions_df.filter(LAST_WEEK.holds()))
    assert_matches_sql(sessions_df, awkward_folder, product_sql.SESSIONS)
    assert_matches_sql(flagged_df, awkward_folder, product_sql.SESSION_STARTS)


@pytest.mark.parametrize("limit", [1, 64, 320, 321, 4_000])
def test_session_operators_agree_across_timeouts(spark, awkward_folder, limit):
    actions_df = read_action_log(spark, awkward_folder)
    rule = sessions.SessionRule(limit)
    sessions_by_user_day = sessions.list_sessions(actions_df, rule).groupBy(
        "user_id", "event_date"
    )
    assert_same_rows(
        sessions.aggregate_user_day_sessions(actions_df, rule=rule),
        sessions_by_user_day.agg(
            F.sum("actions"), F.count("*"), F.sum("active_seconds")
        ),
    )


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_lookup_matches_brute_force_search(spark, ahead):
    rng = random.Random(2)
    start = datetime(2023, 3, 20)

    def random_key_time():
        return rng.choice([None, 1, 1, 1, 2, 3]), start + timedelta(
            hours=3 * rng.randrange(120)
        )

    lookups = [random_key_time() for _ in range(600)]
    references = [
        (*key_time, rng.randint(1, 9))
        for key_time in [random_key_time() for _ in range(50)] * 2
    ]
    expected = []
    for (key, time), lookup_count in Counter(lookups).items():
        candidates = [
            (abs(ref_time - time), value)
            for ref_key, ref_time, value in references
            if ref_key == key and (ref_time >= time if ahead else ref_time <= time)
        ]
        expected.append(
            (key, time, min(candidates)[1] if candidates else None, lookup_count)
        )

    events = [(*key_time, None, True) for key_time in lookups] + [
        (*ref, False) for ref in references
    ]
    events_df = make_df(
        spark, "key int, time timestamp_ntz, mark int, asks boolean", events
    )
    matches_df = match_as_of(events_df, ["key"], ahead)
    assert_same_rows(matches_df.groupBy("key", "time", "mark").sum("askers"), expected)


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse"])
def test_connected_components_match_brute_force_with_small_batches(spark, shape):
    rng = random.Random(4)
    nodes = [-(2**63), 2**63 - 1, *range(400)]
    edges = {
        "chain": list(zip(nodes[:-3], nodes[1:])),
        "hub": [
            *((7, node) for node in nodes[:200] if node != 7),
            *zip(nodes[250:], nodes[252:]),
        ],
        "sparse": [tuple(rng.sample(nodes, 2)) for _ in range(260)],
    }[shape]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = make_df(spark, "a long, b long", edges).repartition(12, "a", "b")
    nodes_df = make_df(spark, "node long", zip(nodes))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        result = with_connected_components(nodes_df, edges_df, edges_in_memory=16)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        result,
        [(node, min(members), len(members)) for node, members in components.items()],
    )


def test_registry_scorecard_matches_sql_without_broadcast(spark, awkward_folder):
    warehouse = ParquetWarehouse(spark, awkward_folder)
    registry = ExperimentRegistry(warehouse.table("experiments"), broadcast_rows=0)
    scorecard_df = registry.scorecard(unit_days(warehouse.feed()))
    assert_matches_sql(scorecard_df, awkward_folder, experiments_sql.REGISTRY_SCORECARD)


@pytest.mark.parametrize(
    "query, scans",
    [
        (loads.log_quality_daily, 2),
        (loads.slice_cube, 1),
        (product.like_view_matching, 1),
        (product.report_metric_series, 1),
        (product.rolling_active_users, 1),
        (product.session_flags, 1),
        (product.session_table, 1),
        (product.top_posts_daily, 2),
        (groups.linearized_likes, 1),
        (groups.smoothed_ctr, 1),
        (experiments.aa_group_pair_tests, 1),
        (experiments.aa_split_report, 1),
        (experiments.bucket_tests, 1),
        (experiments.cross_group_messages, 1),
        (experiments.cumulative_daily_test, 1),
        (experiments.experiment_overlap, 1),
        (experiments.global_ctr_interval, 1),
        (experiments.guardrail_metric_tests, 1),
        (experiments.registry_scorecard, 1),
        (models.ctr_mixture_fit, 1),
        (models.smoothing_prior_fit, 1),
    ],
)
def test_plans_have_no_redundant_scans_cross_joins_or_row_wise_udfs(
    spark, sample_folder, capsys, monkeypatch, query, scans
):
    """Count scans across all executed plans, on skewed data where one user has 10% of the rows."""

    def with_explain(action):
        def wrapper(df):
            result = action(df)
            df.explain()
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for method_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            with_explain(getattr(dataframe_cls, method_name)),
        )
    query(spark, sample_folder).collect()
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    final_plans = "".join(plan.split("\n+- == Initial Plan ==")[0] for plan in plans)
    assert len(re.findall("FileScan.*feed_actions", final_plans)) == scans
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", final_plans
    )
