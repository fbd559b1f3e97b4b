"""Validate sketch-based estimates against exact results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from feedgauge.operators.audience import find_heavy_hitters
from feedgauge.queries import product, product_sql
from feedgauge.queries.shared_sql import ACTIONS
from tests.compare import query_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


def test_approx_rolling_audience_is_within_tolerance(spark, folder):
    expected = query_duckdb(
        folder,
        f"""
        WITH visits AS (SELECT DISTINCT event_date, os, user_id FROM {ACTIONS})
        SELECT d.event_date, d.os,
            count(DISTINCT user_id) FILTER (v.event_date = d.event_date),
            count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7),
            count(DISTINCT user_id)
        FROM (SELECT DISTINCT event_date, os FROM visits) d JOIN visits v
            ON v.os IS NOT DISTINCT FROM d.os AND d.event_date - v.event_date BETWEEN 0 AND 27
        GROUP BY ALL
        """,
    ).fetchall()
    result = {
        row[:2]: row[2:]
        for row in product.approx_rolling_audience(spark, folder).collect()
    }
    assert result == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1) for row in expected
    }


def test_heavy_hitters_include_all_heavy_users_and_exclude_light_users(spark, folder):
    rows = query_duckdb(
        folder,
        f"""SELECT event_date, user_id, count(*), sum(count(*)) OVER (PARTITION BY event_date)
        FROM {ACTIONS} GROUP BY event_date, user_id""",
    ).fetchall()
    exact_counts = {row[:2]: row[2:] for row in rows}
    result = product.approx_heavy_users(spark, folder).collect()

    heavy_keys = {
        key
        for key, (user_count, day_total) in exact_counts.items()
        if user_count >= day_total / 100
    }
    assert {row[:2] for row in result} >= heavy_keys
    for row in result:
        user_count, day_total = exact_counts[row[:2]]
        assert row.day_actions == day_total and user_count >= day_total / 200
        assert abs(row.estimated_actions - user_count) <= day_total / 200


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    )
    actions_df = spark.range(600_000).withColumns(
        {"event_date": F.current_date(), "user_id": user_id}
    )
    (heavy_hitter,) = find_heavy_hitters(actions_df).collect()
    assert heavy_hitter.user_id == -1
    assert heavy_hitter.estimated_actions == pytest.approx(6_000, abs=750)


def test_involvement_quantiles_are_within_one_percent_rank_error(spark, folder):
    statement = f"SELECT involvement FROM ({product_sql.USER_INVOLVEMENT}) ORDER BY 1"
    values = [value for (value,) in query_duckdb(folder, statement).fetchall()]
    result = sorted(product.approx_involvement_quantiles(spark, folder).collect())

    assert [row.percent for row in result] == ([10, 25, 50, 75, 90] if values else [])
    for percent, n, estimate in result:
        min_rank = math.floor((percent - 1) / 100 * n)
        max_rank = math.ceil((percent + 1) / 100 * n)
        assert n == len(values)
        assert values[max(min_rank - 1, 0)] <= estimate <= values[min(max_rank, n - 1)]
