"""The per-user involvement table, updated incrementally without rescanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.operators.involvement import INVOLVEMENT_COLUMNS, merge_involvement
from feedgauge.sources.snapshots import SnapshotTable

_SCHEMA_DDL = (
    "user_id bigint, first_use timestamp_ntz, last_use timestamp_ntz, usage_days int, "
    "active_days int, involvement double, active_dates array<date>, change_type string"
)


class InvolvementTable:
    """One row per user. Merges write new snapshots, so a failure leaves the previous one readable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = SnapshotTable(spark, path, StructType.fromDDL(_SCHEMA_DDL))

    def read(self) -> DataFrame:
        """Return each user's current involvement metrics."""
        return self._versions.read().select("user_id", *INVOLVEMENT_COLUMNS)

    def merge(self, actions: DataFrame) -> DataFrame:
        """Merge newly loaded actions and return all users with this merge's ``change_type``."""
        self._versions.commit(merge_involvement(self._versions.read(), actions))
        return self._versions.read().select(
            "user_id", *INVOLVEMENT_COLUMNS, "change_type"
        )
