"""Test that the skewed and non-skewed code paths return the same results. All data is synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedgauge.operators.attribute_history import build_attribute_history
from feedgauge.operators.quality import compute_log_quality
from feedgauge.primitives import crowding
from feedgauge.primitives.as_of import match_as_of
from feedgauge.queries import loads, loads_sql, product, product_sql
from feedgauge.queries.inputs import read_action_log
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import feed_row, make_df, message_row


@pytest.fixture(
    params=[10**9, 100, -1], ids=["none crowded", "busiest crowded", "all crowded"]
)
def any_route(request, monkeypatch):
    monkeypatch.setattr(crowding, "CROWD_ROWS", (request.param, request.param))


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize("size", [100_000, 400_000])
def test_partition_count_scales_with_row_count(spark, monkeypatch, size):
    monkeypatch.setattr(crowding, "VALUES_PER_TASK", 10_000)
    non_skewed_df, _ = crowding.repartition_and_split_skewed(spark.range(size), ["id"])
    partition_sizes = [
        row["count"]
        for row in non_skewed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 11_000


@pytest.mark.parametrize("hot_key, others", [(-1, 900_000), (None, 900_000), (-1, 0)])
def test_hot_key_is_isolated_with_few_other_rows(spark, hot_key, others):
    key = F.when(F.col("id") < others, F.col("id")).otherwise(hot_key)
    df = spark.range(others + 300_000).select(key.alias("key"))
    non_skewed_df, skewed_df = crowding.repartition_and_split_skewed(df, ["key"])
    assert 300_000 <= skewed_df.count() < 301_000
    assert non_skewed_df.count() + skewed_df.count() == others + 300_000


def test_large_uniform_bins_are_not_flagged_as_skewed(spark):
    bins_df = spark.range(crowding.NUM_HASH_BINS).withColumn(
        "size", F.col("id") + 10**9
    )
    assert crowding.flag_skewed_bins(bins_df).filter("crowded").isEmpty()


def test_small_table_isolates_key_that_would_double_partition_size(spark):
    _, skewed_df = crowding.repartition_and_split_skewed(
        spark.range(100_000), [F.greatest("id", F.lit(20_000))]
    )
    assert 20_000 <= skewed_df.count() < 21_000


def test_log_quality_avoids_hash_aggregating_non_skewed_events(
    spark, sample_folder, capsys
):
    plan = get_final_plan(loads.log_quality_daily(spark, sample_folder), capsys)
    assert not re.search(
        r"(HashAggregate\(keys=|Exchange )[^]]*(post_id|receiver_id)", plan
    )


def test_log_quality_matches_sql_at_any_skew_threshold(
    spark, awkward_folder, any_route
):
    defects_df = loads.log_quality_daily(spark, awkward_folder)
    assert_matches_sql(defects_df, awkward_folder, loads_sql.LOG_DEFECTS)


def test_log_quality_counts_null_ids_and_ignores_null_timestamps(
    warehouse_of, any_route
):
    noon = "2023-04-01 12:00"
    feed = [
        feed_row(1, noon),
        feed_row(1, noon, loaded_at="2023-04-05"),
        feed_row(1, noon, country=None),
    ]
    feed += [
        feed_row(None, noon, None, post_id=None, os=None),
        feed_row(None, noon),
    ] * 2
    feed += [
        feed_row(1, noon) | {"time": None},
        feed_row(1, noon) | {"time": None, "loaded_at": None},
    ]
    warehouse = warehouse_of(
        feed_actions=feed, message_actions=[message_row(1, None, noon)] * 3
    )
    assert_same_rows(
        compute_log_quality(warehouse.feed(), warehouse.messages()),
        [
            ("feed", date(2023, 4, 1), 7, 3, 1, 2, 2, 2, 1),
            ("message", date(2023, 4, 1), 3, 2, 0, 3, 0, 0, 0),
        ],
    )


def test_attribute_history_shuffles_non_skewed_users_once(
    spark, sample_folder, capsys, monkeypatch
):
    monkeypatch.setattr(crowding, "CROWD_ROWS", (10**9, 10**9))
    plan = get_final_plan(
        build_attribute_history(read_action_log(spark, sample_folder)), capsys
    )
    assert re.search("FileScan.*feed_actions", plan)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_attribute_history_matches_sql_at_any_skew_threshold(
    spark, awkward_folder, any_route
):
    history_df = loads.user_attribute_history(spark, awkward_folder)
    assert_matches_sql(history_df, awkward_folder, loads_sql.ATTRIBUTE_PERIODS)


def test_attribute_history_ignores_rows_with_null_user_or_time(warehouse_of, any_route):
    first = datetime(2023, 4, 1)
    second = datetime(2023, 4, 3)
    feed = [feed_row(None, first), feed_row(1, first, age=7) | {"time": None}]
    feed += [
        feed_row(1, first, age=None, os="a"),
        feed_row(1, second, os="b"),
        feed_row(1, second, os=""),
    ] * 2
    assert_same_rows(
        build_attribute_history(warehouse_of(feed_actions=feed).feed()),
        [
            (1, first, second, 0, None, "a", "Veldoria", "ads", 1),
            (1, second, None, 0, 20, "", "Veldoria", "ads", 1),
        ],
    )


def test_like_view_matching_uses_two_shuffles_for_non_skewed_keys(
    spark, sample_folder, capsys
):
    plan = get_final_plan(product.like_view_matching(spark, sample_folder), capsys)
    assert len(re.findall(r"- Exchange hashpartitioning\(.*post_id", plan)) == 2
    assert "key_day" not in plan


def test_like_view_matching_scans_feed_once_with_skewed_keys(
    spark, awkward_folder, capsys, monkeypatch
):
    monkeypatch.setattr(crowding, "CROWD_ROWS", (5, 5))
    likes_df = product.like_view_matching(spark, awkward_folder)
    plan = get_final_plan(likes_df, capsys)
    assert "key_day" in plan and plan.count("FileScan") == 1
    assert_matches_sql(likes_df, awkward_folder, product_sql.LIKES_AFTER_VIEWS)


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_lookup_with_null_keys_null_times_and_duplicates(spark, any_route, ahead):
    first, second, third = (datetime(2023, 4, day) for day in (1, 3, 5))
    reference_rows = [
        (1, None, 9),
        (1, second, 4),
        (1, second, 3),
        (None, second, 7),
        (2, first, None),
    ]
    lookups = [(1, None), (1, first), (1, second), (1, third), (2, third)]
    lookups += [(None, None), (None, third)]
    events = [(*row, False) for row in reference_rows] + [
        (*lookup, None, True) for lookup in lookups
    ]
    events_df = make_df(
        spark, "key int, time timestamp_ntz, mark int, asks boolean", events * 2
    )
    expected_values = (
        [9, 3, 3, None, None, 7, None] if ahead else [9, None, 3, 3, None, None, 7]
    )
    expected = [
        (*lookup, 2, value)
        for lookup, value in zip(lookups, expected_values, strict=True)
    ]
    assert_same_rows(match_as_of(events_df, ["key"], ahead), expected)
