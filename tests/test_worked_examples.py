"""Check queries against hand-computed results on small datasets and verify their invariants."""

from __future__ import annotations

from datetime import date, datetime
from math import erfc, sqrt

import pytest
from pyspark.sql import functions as F

from feedgauge.queries import experiments, groups, loads, product
from tests.compare import assert_same_rows
from tests.rows import feed_row, message_row, write_tables

SATURDAY, MONDAY, LATER, FIRST = (date(2023, 4, day) for day in (8, 10, 24, 1))

FEED = [
    feed_row(1, "2023-04-08 10:00:00"),
    feed_row(1, "2023-04-08 10:00:00", loaded_at="2023-04-09 09:00:01"),
    feed_row(1, "2023-04-08 10:00:30", "like"),
    feed_row(1, "2023-04-10 10:00:00", "like"),
    feed_row(2, "2023-04-08 10:15:00", post_id=2, source="organic", os="Android"),
    feed_row(2, "2023-04-08 10:25:00", "like", post_id=None, source="organic"),
    feed_row(2, "2023-04-24 08:00:00", "share", source="organic"),
]
MESSAGES = [
    message_row(1, 2, "2023-04-08 11:00:00"),
    message_row(1, 2, "2023-04-08 11:00:10"),
    message_row(2, 1, "2023-04-08 11:01:00"),
    message_row(2, 3, "2023-04-08 11:02:00", os="Android"),
    message_row(3, None, "2023-04-10 12:00:00"),
]


def make_viewer_rows(
    user_id: int, day: str, likes: int, views: int = 10, **overrides
) -> list[dict]:
    return [
        feed_row(user_id, day, action, **overrides)
        for action in ["like"] * likes + ["view"] * views
    ]


# Both weeks compare CTRs of 0.1 and 0.3 against 0.5 and 0.7, giving the t-statistic and p-value below.
EXPERIMENT_FEED = [
    row
    for user_id, (pre_period_likes, likes) in enumerate(
        [(1, 1), (7, 3), (3, 5), (5, 7)]
    )
    for row in make_viewer_rows(
        user_id, "2023-03-25", pre_period_likes, exp_group=2 + user_id % 2
    )
    + make_viewer_rows(user_id, "2023-04-01", likes, exp_group=1 + user_id // 2)
]
ERROR, T, P = sqrt(0.02), -sqrt(8), 1 - sqrt(0.8)
MARGIN = 1.959964 * ERROR
DETECTABLE = 2.801585 * ERROR
EXPERIMENTS = [
    dict(experiment_id=1, control_group=1, treatment_group=2, start_date=FIRST),
    dict(
        experiment_id=2,
        control_group=1,
        treatment_group=2,
        start_date=date(2023, 3, 25),
    ),
]
DATASETS = {
    "app": dict(feed_actions=FEED, message_actions=MESSAGES),
    "app twice": dict(feed_actions=FEED[::-1] * 2, message_actions=MESSAGES[::-1] * 2),
    "test": dict(feed_actions=EXPERIMENT_FEED, experiments=EXPERIMENTS),
    "test twice": dict(feed_actions=EXPERIMENT_FEED * 2, experiments=EXPERIMENTS),
    "chat": dict(
        feed_actions=EXPERIMENT_FEED,
        message_actions=[
            message_row(0, receiver_id, "2023-04-02") for receiver_id in (2, 2, 1, 9)
        ],
    ),
    "shift": dict(
        feed_actions=make_viewer_rows(1, "2023-04-13", 1)
        + make_viewer_rows(1, "2023-04-14", 2)
        + make_viewer_rows(2, "2023-04-13", 3, os="Android")
        + make_viewer_rows(2, "2023-04-14", 9, 30, os="Android")
    ),
}

# Each case is (query, DATASETS key, SQL fragment selecting the output to check, expected rows).
CASES = [
    (
        loads.slice_cube,
        "app",
        "* EXCEPT (event_date, gender, age) FROM {}"
        " WHERE dimensions IN ('all', 'os') AND day(event_date) = 8",
        [
            ("all", None, 2, 3, 1, 5, 4, 3, 3),
            ("os", "iOS", 2, 2, 1, 3, 3, 2, 2),
            ("os", "Android", 1, 1, 0, 2, 1, 1, 1),
        ],
    ),
    (
        loads.log_quality_daily,
        "app",
        "* FROM {}",
        [
            ("feed", SATURDAY, 5, 1, 1, 1, 0, 0, 1),
            ("feed", MONDAY, 1, 0, 0, 0, 0, 0, 0),
            ("feed", LATER, 1, 0, 0, 0, 0, 1, 0),
            ("message", SATURDAY, 4, 0, 0, 0, 0, 0, 1),
            ("message", MONDAY, 1, 0, 0, 1, 0, 0, 0),
        ],
    ),
    (
        loads.message_reconciliation,
        "app",
        "* FROM {}",
        [(SATURDAY, 4, 1, 1, 2, 5), (MONDAY, 0, 0, 0, 0, 0)],
    ),
    (
        loads.user_attribute_history,
        "app twice",
        "string(valid_from), string(valid_to), os, source FROM {} WHERE user_id > 1",
        [
            ("2023-04-08 10:15:00", "2023-04-08 10:25:00", "Android", "organic"),
            ("2023-04-08 10:25:00", "2023-04-08 11:02:00", "iOS", "organic"),
            ("2023-04-08 11:02:00", "2023-04-24 08:00:00", "Android", "organic"),
            ("2023-04-24 08:00:00", None, "iOS", "organic"),
            ("2023-04-10 12:00:00", None, "iOS", None),
        ],
    ),
    (
        product.messages_received_daily,
        "app",
        "* FROM {}",
        [
            (SATURDAY, 1, 1, 1, True),
            (SATURDAY, 2, 2, 1, True),
            (SATURDAY, 3, 1, 1, False),
        ],
    ),
    (
        product.hourly_kpi_deviation,
        "app",
        "* EXCEPT (os, metric) FROM {} WHERE os = 'iOS' AND metric = 'views'"
        " AND hour(hour_start) = 10 AND day(hour_start) < 10",
        [
            (datetime(2023, 4, 8, 10), 2, 0.0, 0.0, None),
            (datetime(2023, 4, 9, 10), 0, 2 / 7, sqrt(4 / 7), -1 / sqrt(7)),
        ],
    ),
    (
        product.retention_cohorts,
        "app twice",
        "* FROM {}",
        [
            (SATURDAY, source, day_offset, 1, 1, 1.0)
            for source, day_offset in [
                ("ads", 0),
                ("ads", 2),
                ("organic", 0),
                ("organic", 16),
            ]
        ],
    ),
    (
        product.weekly_audience_flow,
        "app twice",
        "* FROM {}",
        [
            (date(2023, 4, 3), 2, 2, 0, 0, 0),
            (MONDAY, 2, 1, 1, 0, 1),
            (LATER, 1, 0, 0, 1, 0),
        ],
    ),
    (
        product.rolling_active_users,
        "app twice",
        "* EXCEPT (service) FROM {} WHERE service = 'app'",
        [(SATURDAY, 2, 2, 2, 1.0), (MONDAY, 2, 3, 3, 2 / 3), (LATER, 1, 1, 3, 1 / 3)],
    ),
    (
        product.feed_to_messenger_funnel,
        "app twice",
        "* FROM {}",
        [
            (SATURDAY, 1, 2, 2, 1.0, 0.0),
            (SATURDAY, 2, 2, 2, 1.0, 315.0),
            (SATURDAY, 3, 2, 2, 1.0, 3180.0),
            (SATURDAY, 4, 2, 1, 0.5, 3660.0),
            *((MONDAY, step, 1, 0, 0.0, None) for step in (1, 2, 3, 4)),
        ],
    ),
    (
        product.top_posts_daily,
        "app",
        "* FROM {}",
        [(SATURDAY, 1, 1, 2, 1, 1, 0.5), (SATURDAY, 2, 2, 1, 1, 0, 0.0)],
    ),
    (
        product.like_view_matching,
        "app",
        "* FROM {}",
        [(SATURDAY, 2, 1, 1, 30.0, 30), (MONDAY, 1, 1, 0, 172_800.0, 172_800)],
    ),
    (product.message_reply_times, "app", "* FROM {}", [(SATURDAY, 4, 2, 0.5, 55.0)]),
    (
        product.session_limit_sensitivity,
        "app",
        "* EXCEPT (event_date) FROM {} WHERE day(event_date) = 8",
        [(5, 6, 100), (10, 5, 100), (20, 5, 700), (30, 5, 700), (60, 3, 6430)],
    ),
    (
        product.ctr_change_breakdown,
        "shift",
        "dimension_value, rate_effect, mix_effect FROM {} WHERE dimension IN ('os', 'source')",
        [("iOS", 3.75, 2.1875), ("Android", 0.0, 1.5625), ("ads", 7.5, 0.0)],
    ),
    (
        groups.smoothed_ctr_histogram,
        "test",
        "* FROM {}",
        [
            (method, bin_index, 3, bin_low, 0.2 / 3, 1)
            for method in ("raw", "smoothed")
            for bin_index, bin_low in [(0, 0.5), (2, 1.9 / 3)]
        ],
    ),
    (
        experiments.cross_group_messages,
        "chat",
        "* FROM {}",
        [(1, 2, 2, 1, 0.5), (1, 1, 1, 1, 0.25), (1, None, 1, 1, 0.25)],
    ),
    (
        experiments.aa_group_pair_tests,
        "test",
        "* FROM {}",
        [(2, 3, 2, 2, 0.2, 0.6, T, 2, P, False)],
    ),
    (
        experiments.global_ctr_interval,
        "test",
        "* FROM {}",
        [
            (1, 2, 0.2, 0.6, 0.4, ERROR, 0.4 - MARGIN, 0.4 + MARGIN, erfc(2)),
            (0, 3, *[None] * 7),
        ],
    ),
    (
        experiments.pre_period_adjusted_test,
        "test",
        "* EXCEPT (p_adjusted) FROM {}",
        [(1, 2, 2, 2, 0.4, T, P, -sqrt(40)), (0, 3, 0, 0, 0.0, None, None, None)],
    ),
    (
        experiments.cumulative_daily_test,
        "test",
        "day(through_date), * EXCEPT (through_date) FROM {}",
        [
            (day, metric, 2, 2, T, P)
            for day in range(1, 8)
            for metric in ("ctr", "lin_likes")
        ],
    ),
    (
        experiments.minimum_detectable_effect,
        "test",
        "* EXCEPT (test_days) FROM {} WHERE test_days = 1",
        [
            ("ctr", 2, 2, 0.4, DETECTABLE, DETECTABLE / 0.4),
            ("likes", 2, 2, 4.0, 10 * DETECTABLE, DETECTABLE / 0.4),
            ("views", 2, 2, 10.0, 0.0, 0.0),
        ],
    ),
    (
        experiments.guardrail_metric_tests,
        "test",
        "* FROM {}",
        [
            ("sessions", 2, 2, 12.0, 16.0, T, P),
            ("active_days", 2, 2, 1.0, 1.0, None, None),
            ("seconds", 2, 2, 0.0, 0.0, None, None),
            ("messages_sent", 2, 2, 0.0, 0.0, None, None),
        ],
    ),
    (
        experiments.sample_ratio_check,
        "test twice",
        "* FROM {}",
        [(1, 2, 2, 0, 0.0, 1.0, False), (2, 2, 3, 1, 0.2, erfc(sqrt(0.1)), False)],
    ),
    (
        experiments.registry_scorecard,
        "test",
        "* FROM {} WHERE experiment_id = 1",
        [
            *(
                (1, metric, 2, 2, T, P, P, False)
                for metric in ("ctr", "likes", "lin_likes")
            ),
            (1, "views", 2, 2, None, None, None, None),
        ],
    ),
    (
        experiments.experiment_overlap,
        "test twice",
        "* FROM {}",
        [
            (1, "treatment", 2, 2, 2, 1.0, FIRST, FIRST),
            (2, "treatment", 1, 3, 2, 2 / 3, FIRST, FIRST),
        ],
    ),
    (
        experiments.ctr_quantile_shift,
        "test",
        "* FROM {} WHERE percent IN (10, 50)",
        [(1, 2, 10, 0.12, 0.52, 0.4), (1, 2, 50, 0.2, 0.6, 0.4)],
    ),
]

INVARIANTS = [
    (
        loads.slice_cube,
        "8 * sum(views + users_sent) OVER (PARTITION BY event_date, dimensions)"
        " = sum(views + users_sent) OVER (PARTITION BY event_date)",
    ),
    (loads.message_reconciliation, "credited = sent - uncredited + overcredited"),
    (product.messages_received_daily, "users_received BETWEEN 1 AND messages_received"),
    (product.retention_cohorts, "if(day_offset = 0, retention = 1, retention <= 1)"),
    (product.rolling_active_users, "dau <= wau AND wau <= mau"),
    (
        product.weekly_audience_flow,
        "retained_users + gone_users = coalesce(sum(active_users)"
        " OVER (ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING), 0)",
    ),
    (
        experiments.cross_group_messages,
        "abs(sum(share) OVER (PARTITION BY sender_group) - 1) < 1e-9",
    ),
]


@pytest.mark.parametrize(
    "query, logs, part, rows", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_hand_computed_rows(spark, tmp_path, query, logs, part, rows):
    result_df = query(spark, write_tables(tmp_path, **DATASETS[logs]))
    assert_same_rows(
        spark.sql(f"SELECT {part.format('{result}')}", result=result_df), rows
    )


@pytest.mark.parametrize(
    "query, law", INVARIANTS, ids=[query.__name__ for query, _ in INVARIANTS]
)
def test_invariant_holds_on_edge_case_tables(spark, awkward_folder, query, law):
    assert {
        row[0] for row in query(spark, awkward_folder).select(F.expr(law)).collect()
    } == {True}
