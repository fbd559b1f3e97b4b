"""Mergeable per-user partial aggregates of a stream's micro-batches, partitioned by event date."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.primitives.spread import broadcast_if_small
from feedgauge.sources import tables

BUNDLE = 16

_MAX_FILTER_USERS = 1_000


def get_compacted_batch_ranges(num_batches: int) -> dict[str, range]:
    """Map each ``bundle`` partition to the batch ids it holds after ``num_batches`` batches.

    Every ``BUNDLE`` ranges of equal size are compacted into one, and their partitions are reused.
    This limits each date to a few dozen directories, however long the stream has run.
    """
    batch_ranges, range_size = {}, 1
    while num_batches:
        num_batches, num_uncompacted = divmod(num_batches, BUNDLE)
        for index in range(num_uncompacted):
            first_id = range_size * (num_batches * BUNDLE + index)
            batch_ranges[f"{range_size}x{index}"] = range(
                first_id, first_id + range_size
            )
        range_size *= BUNDLE
    return batch_ranges


@dataclass(frozen=True)
class Ledger:
    """The stream's stored partial aggregates as of batch ``batch_id``."""

    spark: SparkSession
    path: str
    schema: StructType
    batch_id: int

    def record(self, aggregates_df: DataFrame) -> None:
        """Write this batch's partial aggregates, sorted by user. A replay overwrites them."""
        old_ranges = get_compacted_batch_ranges(self.batch_id)
        new_ranges = get_compacted_batch_ranges(self.batch_id + 1)
        (target_bundle,) = new_ranges.keys() - old_ranges.keys()
        if ranges_to_compact := {
            name: ids for name, ids in old_ranges.items() if name not in new_ranges
        }:
            aggregates_df = aggregates_df.unionByName(
                self._read(self.days(), ranges_to_compact)
            )
        batch_id_col = F.lit(self.batch_id).cast("long")
        output_df = aggregates_df.withColumns(
            {"filed_by": batch_id_col, "bundle": F.lit(target_bundle)}
        )
        tables.overwrite_partitions(
            output_df, self.path, ["event_date", "bundle"], order=["user_id"]
        )

    def days(self) -> list[date]:
        """List all event dates that have partial aggregates."""
        return tables.list_partition_dates(self.spark, self.path)

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the partial aggregates of this and all previous batches for the given dates."""
        return self._read(days, get_compacted_batch_ranges(self.batch_id + 1))

    def earlier(self, days: Collection[date], keys_df: DataFrame) -> DataFrame:
        """Read previous batches' partial aggregates for ``days``, semi-joined with ``keys_df``.

        ``keys_df`` must have a ``user_id`` column. A small set of users is pushed down as a
        filter, so the scan can skip the Parquet pages of all other users.
        """
        aggregates_df = self._read(days, get_compacted_batch_ranges(self.batch_id))
        keys_df = broadcast_if_small(keys_df.dropna().distinct())
        user_ids = [row.user_id for row in keys_df.take(_MAX_FILTER_USERS + 1)]
        if len(user_ids) <= _MAX_FILTER_USERS:
            aggregates_df = aggregates_df.filter(F.col("user_id").isin(user_ids))
        return aggregates_df.join(keys_df, keys_df.columns, "semi")

    def _read(
        self, days: Collection[date], batch_ranges: dict[str, range]
    ) -> DataFrame:
        stored_schema = StructType([*self.schema, *StructType.fromDDL("filed_by long")])
        stored_df = tables.read_partitions(
            self.spark, self.path, stored_schema, event_date=days, bundle=batch_ranges
        )
        # A reused bundle still holds already compacted rows on dates its latest write did not touch.
        is_current = F.col("filed_by").isin([ids[-1] for ids in batch_ranges.values()])
        return stored_df.filter(is_current).drop("filed_by")
