"""Product analytics queries for the audience, sessions, posts and messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators import (
    audience,
    funnel,
    involvement,
    kpis,
    messenger,
    posts,
    sessions,
)
from feedgauge.operators.action_log import count_user_days
from feedgauge.plans import reports
from feedgauge.queries.inputs import (
    read_action_log,
    read_logs,
    read_feed_log,
    read_message_log,
)
from feedgauge.queries.scope import DEFAULT_SCOPE, Scope
from feedgauge.sources.scratch import new_scratch_path
from feedgauge.sources.tables import overwrite_days_and_read
from feedgauge.sources.warehouse import ParquetWarehouse


def feed_daily_report(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the daily feed report: yesterday's DAU, likes, views and CTR, day over day."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "feed_report")
    return reports.write_feed_report(warehouse, scope.as_of, output_path)["feed_report"]


def app_daily_report(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the daily app report: all-time involvement and yesterday's service mix."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "app_report")
    return reports.write_app_report(warehouse, scope.as_of, output_path)["app_report"]


def feed_audience_daily(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute last week's daily feed users, likes, views and CTR, plus likes and views per user."""
    daily_df = kpis.compute_daily_feed_metrics(
        kpis.feed_user_counts(read_feed_log(spark, folder, scope.last_week))
    )
    return daily_df.withColumnRenamed("dau", "feed_users")


def ctr_change_breakdown(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Decompose yesterday's CTR change by OS, traffic source, country and experiment group."""
    dimensions = ["os", "source", "country", "exp_group"]
    return kpis.decompose_ctr_change(
        read_feed_log(spark, folder), scope.yesterday.last, dimensions
    )


def user_day_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count likes, views and messages per day and user across both logs."""
    return count_user_days(read_action_log(spark, folder)).drop("feed_rows")


def service_mix_daily(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count cross-service and messenger-only users and their activity for the last two days."""
    return kpis.compute_service_mix(
        count_user_days(read_action_log(spark, folder, scope.last_two_days))
    )


def session_activity_daily(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute last week's daily sessions, time in product and messages, in total and per user."""
    daily_df = kpis.compute_daily_app_metrics(
        read_action_log(spark, folder, scope.last_week)
    )
    return daily_df.select("event_date", "app_users", *kpis.ACTIVITY_METRICS)


def report_metric_series(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the seven-day time series of both reports in long format for plotting."""
    return kpis.build_metric_series(
        kpis.compute_daily_app_metrics(read_action_log(spark, folder, scope.last_week))
    )


def hourly_kpi_deviation(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare last week's hourly KPIs per OS with the same hour of the preceding seven days."""
    return kpis.compute_hourly_deviation(
        read_feed_log(spark, folder), scope.last_week, ["iOS", "Android"]
    )


def session_flags(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return last week's actions with the preceding inactivity gap and a session-start flag."""
    return sessions.flag_session_starts(read_action_log(spark, folder, scope.last_week))


def session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the full action history into one row per session."""
    return sessions.list_sessions(read_action_log(spark, folder))


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily quantiles of the gap between actions, for tuning the session timeout."""
    gaps_df = sessions.count_gaps(read_action_log(spark, folder))
    return sessions.compute_gap_quantiles(gaps_df, [25, 50, 75, 90, 95, 98])


def session_limit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sessions and time in product for session timeouts of 5 to 60 minutes."""
    gaps_df = sessions.count_gaps(read_action_log(spark, folder))
    return sessions.count_sessions_by_timeout(gaps_df, [5, 10, 20, 30, 60])


def user_involvement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's share of active days between their first and last use."""
    return involvement.compute_user_involvement(read_action_log(spark, folder))


def involvement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of all users and users active every day, and the exact median involvement."""
    return involvement.summarize_involvement(user_involvement(spark, folder))


def approx_involvement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of all-time user involvement."""
    return involvement.compute_involvement_quantiles(
        user_involvement(spark, folder), [10, 25, 50, 75, 90]
    )


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact daily, 7-day and 28-day active users of the feed, the messenger and the app."""
    return audience.compute_rolling_audience(read_action_log(spark, folder))


def approx_rolling_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users per OS from stored daily sketches."""
    sketches_df = audience.build_audience_sketches(read_action_log(spark, folder))
    stored_df = overwrite_days_and_read(
        sketches_df, new_scratch_path(spark, "sketches"), small=True
    )
    return audience.estimate_rolling_audience(stored_df)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 1% of a day's actions."""
    return audience.find_heavy_hitters(read_action_log(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-N retention of feed users by cohort date and traffic source."""
    return audience.compute_cohort_retention(read_feed_log(spark, folder))


def weekly_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return audience.compute_weekly_growth_accounting(read_action_log(spark, folder))


def feed_to_messenger_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the first-week funnel (view, like, message, reply) for each day's new users."""
    return funnel.compute_first_week_funnel(*read_logs(spark, folder))


def top_posts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed posts of each day, with reach, likes and CTR."""
    return posts.get_top_posts(read_feed_log(spark, folder))


def like_view_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily likes that follow a view of the same post and measure the view-to-like delay."""
    return posts.match_likes_to_views(read_feed_log(spark, folder))


def messages_received_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages and senders per receiver and day, including receivers who sent nothing."""
    return messenger.aggregate_receiver_days(read_message_log(spark, folder))


def message_reply_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily reply rate and median reply time."""
    return messenger.compute_reply_times(read_message_log(spark, folder))


def chat_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of two-way conversations, where a treatment can spill over."""
    return messenger.find_conversation_components(read_message_log(spark, folder))
