"""The two morning reports, each with a metrics row, a text summary and a seven-day time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero
from feedgauge.functions.text import (
    format_day_month,
    format_day_month_year,
    format_template,
)
from feedgauge.operators import kpis
from feedgauge.operators.action_log import union_action_logs
from feedgauge.operators.involvement import (
    summarize_involvement,
    compute_user_involvement,
)
from feedgauge.period import Period
from feedgauge.plans.involvement_table import InvolvementTable
from feedgauge.plans.outputs import store_outputs
from feedgauge.primitives.spread import join_summary
from feedgauge.sources.scratch import materialize, materialize_all
from feedgauge.sources.warehouse import Warehouse

SERIES_DAYS = 7

FEED_SUMMARY_TEMPLATE = (
    "Feed on {report_date}, in brackets as a percentage of the day before: "
    "DAU {dau} ({dau_ratio}), likes {likes} ({likes_ratio}), views {views} ({views_ratio}), "
    "CTR in percent {ctr} ({ctr_ratio})."
)
APP_SUMMARY_TEMPLATE = (
    "App on {report_date}: {app_users} users with {actions_per_user} actions each; "
    "percent using feed and messenger {both_pct}, messenger alone {messenger_only_pct}. "
    "All history: {all_users} users with a median involvement of {median_involvement}; "
    "{superactive} never missed a day, in percent {superactive_pct}."
)


def write_feed_report(
    warehouse: Warehouse, as_of: date, folder: str
) -> dict[str, DataFrame]:
    """Write and return ``feed_report`` and ``feed_series`` for the day before ``as_of``."""
    week = Period.before(as_of, SERIES_DAYS)
    daily = materialize(
        kpis.compute_daily_feed_metrics(kpis.feed_user_counts(warehouse.feed(week)))
    )
    day = week.last
    outputs = {
        "feed_report": lambda: _format_report(
            kpis.compute_day_over_day(daily, day), day, FEED_SUMMARY_TEMPLATE
        ),
        "feed_series": lambda: _format_series(
            daily, week, ["dau", "likes", "views", "ctr"]
        ),
    }
    return store_outputs(warehouse.spark, folder, "report_date", day, outputs)


def write_app_report(
    warehouse: Warehouse,
    as_of: date,
    folder: str,
    involvement: InvolvementTable | None = None,
) -> dict[str, DataFrame]:
    """Write and return ``app_report`` and ``app_series`` for the day before ``as_of``.

    Involvement covers the full history, including any data already loaded for ``as_of``. Given an
    ``involvement`` table that is merged up to that point, the report scans only one week of logs.
    """
    week = Period.before(as_of, SERIES_DAYS)
    actions = union_action_logs(warehouse.feed(), warehouse.messages())
    actions_to_date = actions.filter(Period(last=as_of).holds())
    daily, involvement_summary = materialize_all(
        kpis.compute_daily_app_metrics(actions.filter(week.holds())),
        summarize_involvement(
            involvement.read()
            if involvement
            else compute_user_involvement(actions_to_date)
        ),
    )
    rate_cols = ("actions_per_user", "both_pct", "messenger_only_pct")
    yesterday = daily.filter(F.col("event_date") == week.last).agg(
        sum_or_zero("app_users").alias("app_users"),
        *(F.max(name).alias(name) for name in rate_cols),
    )
    metric_cols = ["app_users", *kpis.FEED_METRICS, *kpis.ACTIVITY_METRICS]
    outputs = {
        "app_report": lambda: _format_report(
            join_summary(involvement_summary, yesterday),
            week.last,
            APP_SUMMARY_TEMPLATE,
        ),
        "app_series": lambda: _format_series(daily, week, metric_cols),
    }
    return store_outputs(warehouse.spark, folder, "report_date", week.last, outputs)


def _format_report(metrics: DataFrame, day: date, summary_template: str) -> DataFrame:
    report = metrics.select(F.lit(day).alias("report_date"), "*")
    return report.withColumn("summary", format_template(summary_template))


def _format_series(
    daily: DataFrame, week: Period, metric_cols: Sequence[str]
) -> DataFrame:
    bound_labels = (
        format_day_month_year(F.lit(day)) for day in (week.first, week.last)
    )
    return daily.select(
        "event_date",
        format_day_month("event_date").alias("date_label"),
        *metric_cols,
        F.concat_ws(" to ", *bound_labels).alias("period_label"),
    )
