"""Storage for the slice table: six daily counters by gender, OS and age."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from feedgauge.sources import files, tables
from feedgauge.sources.schemas import SchemaError, check_schema

SLICE_KEY = ("event_date", "dimension", "dimension_value")
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

SLICE_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
        *(StructField(counter, LongType()) for counter in COUNTERS),
    ]
)


class SliceTable:
    """A catalog table of slices, partitioned by ``event_date`` and created if it does not exist.

    ``path`` is the table location; if omitted, the catalog determines it.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None) -> None:
        self.spark = spark
        self.name = name
        requested_path = None if path is None else files.qualify_path(spark, path)
        if not spark.catalog.tableExists(name):
            self._create(requested_path)
        self.path = self._checked_location()
        if requested_path not in (None, self.path):
            raise ValueError(
                f"table {name} lies at {self.path}, not at {requested_path}"
            )

    def read(self) -> DataFrame:
        """Refresh the table and read all slices through the catalog."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*SLICE_SCHEMA.names)

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        return tables.list_partition_dates(self.spark, self.path)

    def replace(self, slices_df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``slices_df``."""
        tables.overwrite_partitions(
            slices_df.select(*SLICE_SCHEMA.names), self.path, small=True
        )
        self.spark.catalog.recoverPartitions(self.name)

    def replace_day(self, day: date, slices_df: DataFrame) -> None:
        """Overwrite the partition for ``day``, even if ``slices_df`` is empty."""
        tables.overwrite_partition(
            slices_df.select(*SLICE_SCHEMA.names), self.path, "event_date", day
        )
        partition_spec = f"PARTITION (event_date = DATE '{day}')"
        statement = f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_spec}"
        self.spark.sql(statement, {"name": self.name})

    def replace_with_nothing(self, days: Collection[date]) -> None:
        """Write empty partitions for days that no longer have any events."""
        for day in days:
            self.replace_day(day, tables.create_empty_df(self.spark, SLICE_SCHEMA))

    def _create(self, path: str | None) -> None:
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in SLICE_SCHEMA
        )
        storage_clause = "USING parquet PARTITIONED BY (event_date)"
        if path is not None:
            files.make_folder(self.spark, path)
            storage_clause += " LOCATION :path"
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) {storage_clause}"
        self.spark.sql(statement, {"name": self.name, "path": path})
        if path is not None and tables.list_partition_dates(self.spark, path):
            self.spark.catalog.recoverPartitions(self.name)

    def _checked_location(self) -> str:
        check_schema(self.name, self.spark.table(self.name).schema, SLICE_SCHEMA)
        metadata = self._details()
        layout = (
            metadata.get("provider", "").lower(),
            metadata.get("partition_columns"),
        )
        if layout != ("parquet", ["event_date"]):
            raise SchemaError(
                f"{self.name}: not a Parquet table partitioned by event_date"
            )
        return files.qualify_path(self.spark, metadata["location"])

    def _details(self) -> dict:
        metadata_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name}
        )
        return json.loads(metadata_df.collect()[0][0])
