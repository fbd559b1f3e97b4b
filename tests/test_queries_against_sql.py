"""Every query with an exact result, against its DuckDB statement on three sets of tables."""

from __future__ import annotations

from functools import partial

import pytest

from feedgauge.parallel import run_concurrently
from feedgauge.queries import (
    experiments,
    experiments_sql,
    groups,
    groups_sql,
    loads,
    loads_sql,
    product,
    product_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql, assert_same_rows

CASES = [
    (loads.daily_slice_etl, loads_sql.YESTERDAYS_SLICES),
    (loads.slice_history_backfill, loads_sql.CLOSED_DAYS_SLICES),
    (loads.slice_late_repair, loads_sql.SLICES_CHANGED_BY_LATE_ROWS),
    (loads.morning_run_resume, loads_sql.MORNING_OUTPUT_SIZES),
    (loads.feed_user_day, loads_sql.FEED_USER_DAYS),
    (loads.messenger_user_day, loads_sql.MESSENGER_USER_DAYS),
    (loads.user_day_table, loads_sql.USER_DAYS),
    (loads.slice_cube, loads_sql.ATTRIBUTE_CUBE),
    (loads.unified_action_log, loads_sql.CLASSIFIED_ACTIONS),
    (loads.involvement_upsert, loads_sql.MERGED_INVOLVEMENT),
    (loads.user_attribute_history, loads_sql.ATTRIBUTE_PERIODS),
    (loads.feed_export_load, loads_sql.PARSED_FEED_EXPORT),
    (loads.message_export_load, loads_sql.PARSED_MESSAGE_EXPORT),
    (loads.parameterized_sql_extract, loads_sql.USERS_BY_COUNTRY),
    (loads.log_quality_daily, loads_sql.LOG_DEFECTS),
    (loads.message_reconciliation, loads_sql.MESSAGE_RECONCILIATION),
    (product.feed_daily_report, product_sql.FEED_REPORT),
    (product.app_daily_report, product_sql.APP_REPORT),
    (product.feed_audience_daily, product_sql.FEED_AUDIENCE),
    (product.ctr_change_breakdown, product_sql.CTR_CHANGE_BREAKDOWN),
    (product.user_day_actions, product_sql.USER_DAY_ACTIONS),
    (product.service_mix_daily, product_sql.SERVICE_MIX),
    (product.session_activity_daily, product_sql.SESSION_ACTIVITY),
    (product.report_metric_series, product_sql.METRIC_SERIES),
    (product.hourly_kpi_deviation, product_sql.HOURLY_DEVIATION),
    (product.session_flags, product_sql.SESSION_STARTS),
    (product.session_table, product_sql.SESSIONS),
    (product.approx_gap_quantiles, product_sql.GAP_QUANTILES),
    (product.session_limit_sensitivity, product_sql.SESSIONS_BY_TIMEOUT),
    (product.user_involvement, product_sql.USER_INVOLVEMENT),
    (product.involvement_summary, product_sql.INVOLVEMENT_SUMMARY),
    (product.rolling_active_users, product_sql.ROLLING_AUDIENCE),
    (product.retention_cohorts, product_sql.COHORT_RETENTION),
    (product.weekly_audience_flow, product_sql.WEEKLY_FLOW),
    (product.feed_to_messenger_funnel, product_sql.FIRST_WEEK_FUNNEL),
    (product.top_posts_daily, product_sql.TOP_POSTS),
    (product.like_view_matching, product_sql.LIKES_AFTER_VIEWS),
    (product.messages_received_daily, product_sql.RECEIVED_MESSAGES),
    (product.message_reply_times, product_sql.REPLY_TIMES),
    (product.chat_components, product_sql.CONVERSATION_COMPONENTS),
    (groups.user_ctr, groups_sql.UNITS),
    (groups.user_ctr_by_attributes, groups_sql.UNITS_BY_ATTRIBUTES),
    (groups.user_ctr_first_rows, groups_sql.TOP_VIEWERS),
    (groups.group_ctr_summary, groups_sql.GROUP_SUMMARY),
    (groups.bucket_metrics, groups_sql.BUCKETS),
    (groups.bucket_ctr_histogram, groups_sql.BUCKET_HISTOGRAM),
    (groups.smoothed_ctr, groups_sql.SMOOTHED_UNITS),
    (groups.linearized_likes, groups_sql.LINEARIZED_UNITS),
    (groups.user_metric_histograms, groups_sql.METRIC_HISTOGRAMS),
    (groups.segment_ctr_histograms, groups_sql.SEGMENT_HISTOGRAMS),
    (groups.smoothed_ctr_histogram, groups_sql.SMOOTHING_HISTOGRAM),
    (groups.ctr_box_summary, groups_sql.CTR_BOX_PLOTS),
    (groups.likes_views_density, groups_sql.LIKES_VIEWS_POINTS),
    (experiments.segment_users, experiments_sql.SEGMENT_USERS),
    (experiments.segment_balance, experiments_sql.SEGMENT_BALANCE),
    (experiments.aa_group_pair_tests, experiments_sql.GROUP_PAIR_TESTS),
    (experiments.minimum_detectable_effect, experiments_sql.DETECTABLE_EFFECTS),
    (experiments.linearization_report, experiments_sql.LINEARIZATION_TESTS),
    (experiments.rank_sum_tests, experiments_sql.RANK_SUM_TESTS),
    (experiments.bucket_tests, experiments_sql.BUCKET_TESTS),
    (experiments.global_ctr_interval, experiments_sql.POOLED_CTR_INTERVALS),
    (experiments.pre_period_adjusted_test, experiments_sql.PRE_PERIOD_TESTS),
    (experiments.cumulative_daily_test, experiments_sql.DAY_BY_DAY_TESTS),
    (experiments.sequential_stopping_test, experiments_sql.SEQUENTIAL_TESTS),
    (experiments.guardrail_metric_tests, experiments_sql.GUARDRAIL_TESTS),
    (experiments.segment_welch_tests, experiments_sql.SEGMENT_TESTS),
    (experiments.ctr_quantile_shift, experiments_sql.CTR_QUANTILE_SHIFT),
    (experiments.feature_interaction_tests, experiments_sql.FEATURE_INTERACTIONS),
    (experiments.cross_group_messages, experiments_sql.GROUP_TRAFFIC),
    (experiments.registry_scorecard, experiments_sql.REGISTRY_SCORECARD),
    (experiments.experiment_overlap, experiments_sql.EXPERIMENT_OVERLAPS),
    (experiments.sample_ratio_check, experiments_sql.SAMPLE_RATIOS),
    (streams.stream_feed_kpis, streams_sql.DAILY_FEED_KPIS),
    (streams.stream_service_mix, streams_sql.DAILY_SERVICE_MIX),
    (streams.stream_user_sessions, streams_sql.USER_DAY_SESSIONS),
    (streams.stream_experiment_monitor, streams_sql.ARM_TOTALS),
    (streams.stream_feed_dedup, streams_sql.DISTINCT_EVENTS),
    (streams.stream_slice_table, streams_sql.ALL_SLICES),
]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_its_statement(
    spark, sample_folder, awkward_folder, empty_folder, query, statement
):
    def check(folder: str) -> None:
        try:
            assert_matches_sql(query(spark, folder), folder, statement)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    folders = (sample_folder, awkward_folder, empty_folder)
    run_concurrently(spark, *(partial(check, folder) for folder in folders))


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 0.5), (1, 0.5)],
        [(2, 0.5)],
        [(1, 0.500001)],
        [(1, None)],
        [(1, float("nan"))],
    ],
)
def test_the_comparison_notices_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
