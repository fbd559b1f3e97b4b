"""Maintain a deduplicated copy of the feed log, in which redelivered events appear once."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.clock import second_of_day
from feedgauge.parallel import estimate_num_partitions
from feedgauge.period import event_date_in
from feedgauge.primitives.spread import MAX_BROADCAST_ROWS
from feedgauge.sources import schemas, tables
from feedgauge.sources.warehouse import Warehouse
from feedgauge.streaming.run import StreamSettings, start

EVENT_KEY = schemas.event_columns(schemas.FEED)

_EPOCH_DATE = date(1970, 1, 1)
_COLOCATION_WINDOW_SECONDS = 600


def follow_distinct_events(
    warehouse: Warehouse, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that appends each feed event, on first arrival, to a date-partitioned log."""
    feed_df = warehouse.stream("feed_actions", settings.files_per_batch)
    return start(
        feed_df, lambda batch_df, _: append_new_events(batch_df, path), settings
    )


def append_new_events(
    feed_df: DataFrame, path: str, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> None:
    """Append the events that are not already in the log at ``path``. The call is idempotent.

    The log itself serves as the deduplication state. Duplicates share an event date, so only the
    partitions for the incoming dates are compared, regardless of their age. New and existing rows
    are deduplicated in a single shuffle, whose tasks also write the output files.
    """
    row_counts = _count_rows_by_day(feed_df)
    events_df = feed_df.withColumn("stored", F.lit(False))
    if tables.list_partition_dates(feed_df.sparkSession, path):
        candidates_df = _read_duplicate_candidates(
            feed_df, row_counts, path, broadcast_rows
        )
        row_counts += _count_rows_by_day(candidates_df)
        events_df = events_df.unionByName(
            candidates_df.withColumn("stored", F.lit(True))
        )
    new_events_df = (
        _repartition_by_day(events_df, row_counts)
        .groupBy(*EVENT_KEY, "event_date", "task")
        .agg(F.min("loaded_at").alias("loaded_at"), F.bool_or("stored").alias("stored"))
        .filter(~F.col("stored"))
    )
    tables.append_rows(new_events_df.drop("task", "stored"), path, arranged=True)


def _count_rows_by_day(df: DataFrame) -> Counter[int]:
    """Count rows per event date, keyed by days since ``_EPOCH_DATE``."""
    return Counter(dict(df.groupBy(F.unix_date("event_date")).count().collect()))


def _repartition_by_day(df: DataFrame, row_counts: Counter[int]) -> DataFrame:
    """Repartition by a new ``task`` column, giving each day its own partitions based on its size.

    A user's rows within a short time window are similar, so they are colocated to improve
    compression. A very active user's day is still split across partitions to avoid skew.
    """
    partitions_per_day = {
        day: estimate_num_partitions(count)
        for day, count in row_counts.items()
        if day is not None
    }
    *offsets, num_partitions = accumulate(partitions_per_day.values(), initial=0)

    def lookup_by_day(values: list[int]) -> Column:
        map_keys, map_values = (
            F.lit(items).cast("array<int>")
            for items in (list(partitions_per_day), values)
        )
        return F.map_from_arrays(map_keys, map_values)[F.unix_date("event_date")]

    user_window_hash = F.xxhash64(
        "user_id", F.floor(second_of_day() / _COLOCATION_WINDOW_SECONDS)
    )
    partition_id = F.coalesce(
        lookup_by_day(offsets)
        + F.pmod(user_window_hash, lookup_by_day(list(partitions_per_day.values()))),
        F.lit(0),
    )
    return df.withColumn("task", partition_id.cast("int")).repartitionById(
        max(num_partitions, 1), "task"
    )


def _read_duplicate_candidates(
    feed_df: DataFrame, row_counts: Counter[int], path: str, broadcast_rows: int
) -> DataFrame:
    """Read the stored events that the incoming rows might duplicate.

    To avoid shuffling a whole stored day for a few late rows, the days with the fewest incoming
    rows are filtered during the scan by a broadcast semi-join, up to ``broadcast_rows`` incoming
    rows in total. The remaining days are read in full.
    """
    counts_by_date = {
        _EPOCH_DATE + timedelta(day): count
        for day, count in reversed(row_counts.most_common())
    }
    broadcast_dates = {
        day
        for day, total in zip(counts_by_date, accumulate(counts_by_date.values()))
        if total <= broadcast_rows
    }
    shuffle_dates = counts_by_date.keys() - broadcast_dates

    def read_stored_events(dates: set[date]) -> DataFrame:
        return tables.read_partitions(
            feed_df.sparkSession, path, feed_df.schema, event_date=dates
        )

    join_keys_df = feed_df.filter(event_date_in(broadcast_dates)).select(
        "user_id", "time"
    )
    matched_df = read_stored_events(broadcast_dates).join(
        F.broadcast(join_keys_df), join_keys_df.columns, "semi"
    )
    return read_stored_events(shuffle_dates).unionByName(matched_df)
