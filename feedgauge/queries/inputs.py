"""Input and output helpers shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.experiments.units import build_unit_table
from feedgauge.operators.action_log import union_action_logs
from feedgauge.period import ALL_TIME, Period
from feedgauge.sources.scratch import new_scratch_path, unique_name
from feedgauge.sources.slice_table import SliceTable
from feedgauge.sources.warehouse import ParquetWarehouse


def read_feed_log(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the feed log for a period."""
    return ParquetWarehouse(spark, folder).feed(period)


def read_message_log(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the message log for a period."""
    return ParquetWarehouse(spark, folder).messages(period)


def read_logs(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> tuple[DataFrame, DataFrame]:
    """Read the feed log and the message log for a period."""
    return read_feed_log(spark, folder, period), read_message_log(spark, folder, period)


def read_action_log(
    spark: SparkSession, folder: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read the union of the feed and message logs for a period."""
    return union_action_logs(*read_logs(spark, folder, period))


def load_all_group_units(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    """Build the experiment unit table for a period, excluding rows with a null ``exp_group``."""
    return build_unit_table(
        read_feed_log(spark, folder, period).filter(F.col("exp_group").isNotNull())
    )


def create_scratch_slice_table(spark: SparkSession) -> SliceTable:
    """Create an empty, uniquely named slice table for a single run."""
    return SliceTable(spark, unique_name("slices"), new_scratch_path(spark, "slices"))
