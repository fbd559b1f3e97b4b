"""A versioned table with atomic snapshot commits, so readers never see a partial update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.sources import files, tables


class SnapshotTable:
    """Numbered snapshots in one directory. The latest one with a commit marker is current.

    An interrupted write leaves a version without a marker, which readers skip.
    Older versions are not deleted; expiring them is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        for version in reversed(self._versions()):
            if files.exists(self.spark, f"{self._folder(version)}/_COMMITTED"):
                return tables.read_table(self.spark, self._folder(version), self.schema)
        return tables.create_empty_df(self.spark, self.schema)

    def commit(self, df: DataFrame) -> None:
        """Commit ``df`` as a new version. It may safely be derived from ``read()``."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        df.select(*self.schema.names).write.parquet(version_dir)
        files.touch(self.spark, f"{version_dir}/_COMMITTED")

    def _versions(self) -> list[int]:
        name_parts = (
            name.partition("-") for name in files.list_names(self.spark, self.path)
        )
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == "version"
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:06d}"
