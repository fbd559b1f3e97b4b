"""Upserts into a table with one row per user and day, rewriting only the affected buckets.

Each day is hash-bucketed by user, one file per bucket, and its bucket count doubles as it grows.
A late row therefore rewrites one file of bounded size, however many users its day has. A day is
rebuilt from the ledger only if its bucket count just changed or an interrupted write lost a file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.parallel import shuffles_sized_for
from feedgauge.period import day_literal, event_date_in
from feedgauge.sources import files, tables
from feedgauge.sources.scratch import materialize
from feedgauge.streaming.update import Update

_USER_DAY_KEY = ["user_id", "event_date"]
_PARTITION_COLUMNS = ["event_date", "bucket"]


def upsert_user_days(
    update: Update,
    summarize: Callable[[DataFrame], DataFrame],
    path: str,
    users_per_bucket: int,
) -> None:
    """Upsert the daily summaries of the batch's users. The operation is idempotent."""
    spark = update.tallies.sparkSession
    previous_df = update.earlier()
    old_bucket_counts, bucket_counts = _bucket_counts(
        update, previous_df, users_per_bucket
    )
    if not bucket_counts:
        return
    bucket_files = _list_bucket_files(spark, path, update.days)
    file_counts = Counter(day for day, _ in bucket_files)
    incremental_days = {
        day
        for day in bucket_counts
        if old_bucket_counts[day] == bucket_counts[day] == file_counts[day]
    }

    incremental_df = previous_df.unionByName(update.tallies).filter(
        event_date_in(incremental_days)
    )
    aggregates_df = incremental_df.unionByName(
        update.ledger.read(bucket_counts.keys() - incremental_days)
    )
    upsert_keys_df = (
        update.tallies.filter(event_date_in(incremental_days))
        .select(*_USER_DAY_KEY)
        .distinct()
    )
    affected_buckets = (
        upsert_keys_df.select("event_date", _bucket_id(bucket_counts))
        .distinct()
        .collect()
    )

    # Even a small batch can trigger a full rebuild of a day, or affect all of its buckets.
    with shuffles_sized_for(
        spark, aggregates_df.count() + len(affected_buckets) * users_per_bucket
    ):
        output_df = summarize(aggregates_df).withColumn(
            "bucket", _bucket_id(bucket_counts)
        )
        if affected_buckets:
            reader = spark.read.schema(output_df.schema).option("basePath", path)
            existing_df = reader.parquet(
                *(bucket_files[tuple(bucket)] for bucket in affected_buckets)
            )
            output_df = output_df.unionByName(
                existing_df.join(upsert_keys_df, _USER_DAY_KEY, "anti")
            )
        tables.overwrite_partitions(
            output_df, path, _PARTITION_COLUMNS, small=True, order=["user_id"]
        )


def _bucket_counts(
    update: Update, previous_df: DataFrame, users_per_bucket: int
) -> tuple[dict[date, int], dict[date, int]]:
    """Return each affected day's bucket count, a power of two, before and after the batch."""
    new_users_df = (
        update.tallies.select(*_USER_DAY_KEY)
        .distinct()
        .join(previous_df, _USER_DAY_KEY, "anti")
    )
    delta_df = materialize(new_users_df.groupBy("event_date").count())
    user_counts = dict(
        update.totals(delta_df, tables.DATE_PARTITION_COLUMNS)
        .filter(event_date_in(update.days))
        .collect()
    )
    new_user_counts = dict(delta_df.collect())

    def required_buckets(num_users: int) -> int:
        return 1 << (max(num_users - 1, 0) // users_per_bucket).bit_length()

    old_bucket_counts = {
        day: required_buckets(count - new_user_counts.get(day, 0))
        for day, count in user_counts.items()
    }
    return old_bucket_counts, {
        day: required_buckets(count) for day, count in user_counts.items()
    }


def _bucket_id(bucket_counts: Mapping[date, int]) -> Column:
    days = F.array(*map(day_literal, bucket_counts))
    counts = F.lit(list(bucket_counts.values()))
    num_buckets = F.map_from_arrays(days, counts)[F.col("event_date")]
    return F.pmod(F.xxhash64("user_id"), num_buckets).cast("int")


def _list_bucket_files(
    spark: SparkSession, path: str, days: list[date]
) -> dict[tuple[date, int], str]:
    """Map each ``(day, bucket)`` to the path of its Parquet file."""
    pattern = (
        f"{path}/event_date={{{','.join(map(str, days))}}}/bucket=*/part-*.parquet"
    )
    bucket_files = {}
    for file in files.glob_paths(spark, pattern):
        day, bucket = (folder.partition("=")[2] for folder in file.split("/")[-3:-1])
        bucket_files[date.fromisoformat(day), int(bucket)] = file
    return bucket_files
