"""Queries that run a streaming job over all available events and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedgauge.queries.inputs import create_scratch_slice_table
from feedgauge.sources.schemas import FEED
from feedgauge.sources.scratch import new_scratch_path
from feedgauge.sources.tables import read_table
from feedgauge.sources.warehouse import ParquetWarehouse, Warehouse
from feedgauge.streaming import daily, dedup, experiments
from feedgauge.streaming.run import StreamSettings


def stream_feed_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily DAU, likes, views and CTR incrementally from the feed stream."""
    return _run_stream_and_read(
        spark, folder, daily.follow_feed_kpis, daily.FEED_KPIS_SCHEMA
    )


def stream_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily feed and messenger user split incrementally from both streams."""
    return _run_stream_and_read(
        spark, folder, daily.follow_service_mix, daily.SERVICE_MIX_SCHEMA
    )


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sessions and active time per user and day incrementally from both streams."""
    return _run_stream_and_read(
        spark, folder, daily.follow_user_sessions, daily.USER_SESSIONS_SCHEMA
    )


def stream_experiment_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-arm totals for each registered experiment incrementally from the feed stream."""
    return _run_stream_and_read(
        spark, folder, experiments.follow_experiments, experiments.ARM_TOTALS_SCHEMA
    )


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered events in the feed stream."""
    return _run_stream_and_read(
        spark, folder, dedup.follow_distinct_events, FEED.simpleString()
    )


def stream_slice_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the slice table incrementally from both streams."""
    table = create_scratch_slice_table(spark)
    settings = StreamSettings(new_scratch_path(spark, "stream_state"))
    daily.start_slices_stream(
        ParquetWarehouse(spark, folder), table, settings
    ).awaitTermination()
    return table.read()


def _run_stream_and_read(
    spark: SparkSession,
    folder: str,
    follow: Callable[[Warehouse, str, StreamSettings], StreamingQuery],
    columns: str,
) -> DataFrame:
    output_path = new_scratch_path(spark, "stream_table")
    state_path = new_scratch_path(spark, "stream_state")
    follow(
        ParquetWarehouse(spark, folder), output_path, StreamSettings(state_path)
    ).awaitTermination()
    return read_table(spark, output_path, StructType.fromDDL(columns))
