"""Queries that load, write and validate the logs and the slice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.clock import loaded_since
from feedgauge.operators import messenger, quality, slices
from feedgauge.plans import morning, slice_load
from feedgauge.plans.attribute_table import store_attribute_history
from feedgauge.plans.export_load import load_export
from feedgauge.plans.involvement_table import InvolvementTable
from feedgauge.queries.inputs import (
    read_action_log,
    read_logs,
    read_feed_log,
    read_message_log,
    create_scratch_slice_table,
)
from feedgauge.queries.scope import DEFAULT_SCOPE, Scope
from feedgauge.sources.exports import FEED_EXPORT, MESSAGE_EXPORT, ExportFormat
from feedgauge.sources.scratch import new_scratch_path, unique_name
from feedgauge.sources.sql import run_sql
from feedgauge.sources.tables import overwrite_days_and_read
from feedgauge.sources.warehouse import ParquetWarehouse

USERS_BY_COUNTRY = """
    SELECT exp_group, country, count(DISTINCT user_id) AS users, count(*) AS actions
    FROM IDENTIFIER(:log)
    WHERE event_date BETWEEN :first_day AND :last_day
      AND array_contains(:groups, exp_group)
      AND country IS DISTINCT FROM :left_out
    GROUP BY exp_group, country
"""


def daily_slice_etl(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Load yesterday's six counters by gender, OS and age, and return the stored rows."""
    return slice_load.load_day(
        ParquetWarehouse(spark, folder), scope.as_of, create_scratch_slice_table(spark)
    )


def slice_history_backfill(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Backfill every completed day and return the slice table."""
    return slice_load.backfill(
        ParquetWarehouse(spark, folder), scope.as_of, create_scratch_slice_table(spark)
    )


def slice_late_repair(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the slices added or changed by events that arrived after their daily load."""
    warehouse = ParquetWarehouse(spark, folder)
    table = create_scratch_slice_table(spark)
    slice_load.load_without_late_rows(warehouse, scope.as_of, table)
    return slice_load.repair_late_days(warehouse, scope.as_of, table)


def morning_run_resume(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Resume a morning run that stopped after the slices job and summarize its outputs."""
    warehouse = ParquetWarehouse(spark, folder)
    output_path = new_scratch_path(spark, "morning")
    table_name = unique_name("slices")
    morning.run_morning_jobs(
        warehouse, scope.as_of, output_path, table_name, jobs=["slices"]
    )
    morning.run_morning_jobs(warehouse, scope.as_of, output_path, table_name)
    return morning.summarize_outputs(spark, output_path)


def feed_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate views and likes per day, user and attribute set, as in the daily load."""
    return slices.aggregate_feed_user_days(read_feed_log(spark, folder))


def messenger_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sent and received messages per day and sender, as in the daily load."""
    return slices.aggregate_messenger_user_days(read_message_log(spark, folder))


def user_day_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return counters per day, user and attribute set, which roll up to any slice."""
    return overwrite_days_and_read(
        slices.aggregate_user_days(*read_logs(spark, folder)),
        new_scratch_path(spark, "user_days"),
    )


def slice_cube(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate last week's users and counters for every combination of gender, OS and age."""
    return slices.build_attribute_cube(*read_logs(spark, folder, scope.last_week))


def unified_action_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the union of both logs, with actions classified as like, view or message."""
    actions_df = read_action_log(spark, folder)
    return overwrite_days_and_read(
        actions_df.select("user_id", "time", "event_date", "action", "kind"),
        new_scratch_path(spark, "actions"),
    )


def involvement_upsert(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the involvement table after upserting actions loaded since the start of yesterday."""
    actions_df = read_action_log(spark, folder)
    is_new = loaded_since(scope.yesterday.first)
    table = InvolvementTable(spark, new_scratch_path(spark, "involvement"))
    table.merge(actions_df.filter(~is_new))
    return table.merge(actions_df.filter(is_new))


def user_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's attributes and experiment group."""
    return store_attribute_history(
        ParquetWarehouse(spark, folder), new_scratch_path(spark, "attributes")
    )


def feed_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed export and return each line's typed values or reject reason."""
    return _load_export(spark, folder, "feed_export", FEED_EXPORT)


def message_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the message export and return each line's typed values or reject reason."""
    return _load_export(spark, folder, "message_export", MESSAGE_EXPORT)


def parameterized_sql_extract(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run parameterized SQL that summarizes the A/A groups by country, excluding one country."""
    params = {
        "first_day": scope.aa_period.first,
        "last_day": scope.aa_period.last,
        "groups": list(scope.aa_pair),
        "left_out": "Isle d'Orvane",
    }
    warehouse = ParquetWarehouse(spark, folder)
    return run_sql(warehouse, USERS_BY_COUNTRY, {"log": "feed_actions"}, params)


def log_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, late and incomplete rows per log and day."""
    return quality.compute_log_quality(*read_logs(spark, folder))


def message_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the slice table's daily counts of sent and received messages."""
    return messenger.reconcile_messages(read_message_log(spark, folder))


def _load_export(
    spark: SparkSession, folder: str, name: str, layout: ExportFormat
) -> DataFrame:
    lines_df = ParquetWarehouse(spark, folder).table(name)
    output_path = new_scratch_path(spark, name)
    return load_export(
        lines_df, layout, f"{output_path}/log", f"{output_path}/quarantine"
    )
