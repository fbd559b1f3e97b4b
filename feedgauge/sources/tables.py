"""Read and write Parquet tables, with idempotent partition overwrites."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.parallel import get_target_parallelism
from feedgauge.sources import files

DATE_PARTITION_COLUMNS = ("event_date",)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    **partition_values: Collection[date | str],
) -> DataFrame:
    """Read the partitions matching the given values, without listing files in other partitions."""
    partition_paths = files.glob_paths(spark, _partition_glob(path, partition_values))
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*partition_paths).select(*schema.names)


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted partition dates of a table partitioned by ``event_date``."""
    partition_paths = files.glob_paths(spark, f"{path}/event_date=????-??-??")
    return sorted(
        date.fromisoformat(folder.rpartition("=")[2]) for folder in partition_paths
    )


def collect_event_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct event dates. Safe to collect, as there is one row per day."""
    return sorted(
        row.event_date for row in df.select("event_date").distinct().collect()
    )


def overwrite_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str] = DATE_PARTITION_COLUMNS,
    small: bool = False,
    order: Sequence[str] = (),
) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    Existing partitions remain until all new ones are computed. Set ``small`` when every partition
    is an aggregate that fits in one file. Such writes are bound by file system latency, so they
    use full parallelism regardless of data size. ``order`` sorts the rows within each file.
    """
    shuffled_df = (
        df.repartition(get_target_parallelism(df.sparkSession), *by)
        if small
        else _rebalance(df, by)
    )
    _write_dynamic_overwrite(shuffled_df.sortWithinPartitions(*by, *order), path, by)


def overwrite_partition(
    df: DataFrame, path: str, column: str, value: date | str
) -> None:
    """Overwrite the partition ``column = value`` with a summary DataFrame, even an empty one."""
    spark = df.sparkSession
    partition_path = f"{path}/{column}={value}"
    if not re.fullmatch(r"[\w-]+", str(value), re.ASCII):
        raise ValueError(f"{value!r} is not a date or a plain label")
    existing_files = files.list_names(spark, partition_path)
    _write_dynamic_overwrite(df.withColumn(column, F.lit(value)), path, [column])
    if existing_files and files.list_names(spark, partition_path) == existing_files:
        # The input was empty, and dynamic overwrite only replaces partitions that receive rows.
        df.drop(column).limit(0).write.mode("overwrite").parquet(partition_path)


def append_rows(
    df: DataFrame,
    path: str,
    by: Sequence[str] = DATE_PARTITION_COLUMNS,
    arranged: bool = False,
) -> None:
    """Append ``df`` to a table partitioned by the ``by`` columns, if any.

    An interrupted call may leave a visible partial write, but its remaining rows are never
    committed. Spark's built-in append would leave completed task output in a hidden directory,
    which the next append would also commit. Set ``arranged`` to skip the shuffle when each task
    already holds the rows of one output file.
    """
    output_df = df if arranged else _rebalance(df, by)
    with files.staged(df.sparkSession, path) as staging_path:
        output_df.write.partitionBy(*by).parquet(staging_path)


def overwrite_days_and_read(df: DataFrame, path: str, small: bool = False) -> DataFrame:
    """Overwrite the date partitions present in ``df`` and return the full stored table."""
    overwrite_partitions(df, path, small=small)
    return read_table(df.sparkSession, path, df.schema)


def _partition_glob(
    path: str, partition_values: Mapping[str, Collection[date | str]]
) -> str:
    segments = (
        f"{column}={{{','.join(map(str, values))}}}"
        for column, values in partition_values.items()
    )
    return "/".join([path, *segments])


def _rebalance(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    return df.hint("rebalance", *by)


def _write_dynamic_overwrite(df: DataFrame, path: str, by: Sequence[str]) -> None:
    if not by:
        raise ValueError("name at least one partition column")
    writer = df.write.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)
