"""Streaming jobs that maintain the daily tables, using the same operators as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.arithmetic import percentage, totals
from feedgauge.operators import kpis, sessions, slices
from feedgauge.operators.action_log import (
    action_count_conditions,
    count_user_days,
    union_action_logs,
)
from feedgauge.period import event_date_in
from feedgauge.sources.slice_table import SLICE_KEY, SliceTable
from feedgauge.sources.tables import DATE_PARTITION_COLUMNS, overwrite_partitions
from feedgauge.sources.warehouse import Warehouse
from feedgauge.streaming.run import StreamSettings, start_incremental_stream
from feedgauge.streaming.update import Update
from feedgauge.streaming.user_days import upsert_user_days

FEED_KPIS_SCHEMA = "event_date date, dau bigint, likes bigint, views bigint, ctr double"
SERVICE_MIX_SCHEMA = (
    "event_date date, app_users bigint, actions bigint, both_users bigint, "
    "messenger_only_users bigint"
)
USER_SESSIONS_SCHEMA = "user_id bigint, event_date date, actions bigint, sessions bigint, active_seconds bigint"


def follow_feed_kpis(
    warehouse: Warehouse, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that maintains daily DAU, likes, views and CTR (``FEED_KPIS_SCHEMA``)."""

    def aggregate(counts_df: DataFrame) -> DataFrame:
        daily_df = kpis.compute_daily_feed_metrics(
            _sum_by_user_day(counts_df, "likes", "views")
        )
        return daily_df.select("event_date", "dau", "likes", "views")

    def write_update(update: Update) -> None:
        daily_df = _get_totals_for_updated_days(update, aggregate).withColumn(
            "ctr", percentage("likes", "views")
        )
        overwrite_partitions(daily_df, path, small=True)

    feed_df = warehouse.stream("feed_actions", settings.files_per_batch)
    events_df = feed_df.select("event_date", "user_id", "action")
    return start_incremental_stream(
        events_df, kpis.feed_user_counts, write_update, settings
    )


def follow_service_mix(
    warehouse: Warehouse, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that maintains daily user counts by service (``SERVICE_MIX_SCHEMA``)."""

    def aggregate(counts_df: DataFrame) -> DataFrame:
        daily_df = kpis.compute_service_mix(
            _sum_by_user_day(counts_df, *action_count_conditions())
        )
        return daily_df.drop("actions_per_user", "both_pct", "messenger_only_pct")

    def write_update(update: Update) -> None:
        overwrite_partitions(
            _get_totals_for_updated_days(update, aggregate), path, small=True
        )

    events_df = _read_action_stream(warehouse, settings).select(
        "event_date", "user_id", "action", "service"
    )
    return start_incremental_stream(events_df, count_user_days, write_update, settings)


def follow_user_sessions(
    warehouse: Warehouse, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that maintains sessions and active time per user and day.

    The output follows ``USER_SESSIONS_SCHEMA``. The stream's state records every active second, so
    a late event can still merge two sessions. Each day is stored in parts of bounded size, and
    only the parts containing a micro-batch's users are rewritten.
    """

    def aggregate(counts_df: DataFrame) -> DataFrame:
        return sessions.aggregate_sessions_from_slots(
            sessions.merge_slot_tallies(counts_df)
        )

    def write_update(update: Update) -> None:
        upsert_user_days(update, aggregate, path, settings.users_per_part)

    events_df = _read_action_stream(warehouse, settings).select(
        "event_date", "user_id", "time"
    )
    return start_incremental_stream(
        events_df, sessions.slot_tallies, write_update, settings
    )


def start_slices_stream(
    warehouse: Warehouse, table: SliceTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that maintains the slice table, so that late events need no backfill."""

    def write_update(update: Update) -> None:
        table.replace(
            _get_totals_for_updated_days(update, slices.slices_from_tallies, SLICE_KEY)
        )

    events_df = _read_action_stream(warehouse, settings).select(
        *slices.USER_DAY_KEY, "service", "action", "post_id", "receiver_id"
    )
    return start_incremental_stream(
        events_df, slices.slice_tallies, write_update, settings
    )


def _read_action_stream(warehouse: Warehouse, settings: StreamSettings) -> DataFrame:
    return union_action_logs(
        warehouse.stream("feed_actions", settings.files_per_batch),
        warehouse.stream("message_actions", settings.files_per_batch),
    )


def _sum_by_user_day(counts_df: DataFrame, *count_columns: str) -> DataFrame:
    return counts_df.groupBy("event_date", "user_id").agg(*totals(*count_columns))


def _get_totals_for_updated_days(
    update: Update,
    aggregate: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = DATE_PARTITION_COLUMNS,
) -> DataFrame:
    return update.totals(update.change(aggregate, by), by).filter(
        event_date_in(update.days)
    )
