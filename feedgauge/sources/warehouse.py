"""Schema-validated batch and streaming access to the input tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedgauge.period import ALL_TIME, Period
from feedgauge.sources.schemas import TABLES, check_schema


class UnknownTableError(LookupError):
    """Raised when a table name is not defined in the warehouse."""


class Warehouse(ABC):
    """Reader for the app's tables. Validates each against its declared schema on first access.

    Both action logs get an ``event_date`` column derived from ``time``. If a log already stores
    that column, it is used directly so that period filters benefit from partition pruning.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read the raw table as a batch DataFrame."""

    @abstractmethod
    def _read_stream(
        self, name: str, reader: DataStreamReader, source_schema: StructType
    ) -> DataFrame:
        """Read the raw table as a streaming DataFrame."""

    def table(self, name: str) -> DataFrame:
        """Read a table and select its declared columns."""
        return _select_declared_columns(self._open(name), TABLES[name])

    def feed(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the views and likes with an event time in ``period``."""
        return self.table("feed_actions").filter(period.holds())

    def messages(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the messages with an event time in ``period``."""
        return self.table("message_actions").filter(period.holds())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with the same columns as ``table``."""
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        source_schema = self._open(name).schema
        return _select_declared_columns(
            self._read_stream(name, reader, source_schema), TABLES[name]
        )

    def _open(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise UnknownTableError(
                f"unknown table {name!r}; the tables are {', '.join(TABLES)}"
            )
        if name not in self._opened:
            raw_df = self._read(name)
            check_schema(name, raw_df.schema, TABLES[name])
            self._opened.setdefault(name, raw_df)
        return self._opened[name]


class ParquetWarehouse(Warehouse):
    """Warehouse backed by a folder of ``<name>.parquet`` files or directories.

    Batch reads use the file listing from the table's first access, so all outputs of a run are
    computed from the same snapshot.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _read_stream(
        self, name: str, reader: DataStreamReader, source_schema: StructType
    ) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if "event_date" not in source_schema.names:
            # The file stream source rejects a single-file path but accepts a glob matching it.
            path = f"{self.folder}/{{{name}}}.parquet"
        return reader.schema(source_schema).parquet(path)


class CatalogWarehouse(Warehouse):
    """Warehouse backed by a database in the Spark session's catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        super().__init__(spark)
        self.database = database

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def _read_stream(
        self, name: str, reader: DataStreamReader, source_schema: StructType
    ) -> DataFrame:
        return reader.table(f"{self.database}.{name}")


def _select_declared_columns(
    raw_df: DataFrame, declared_schema: StructType
) -> DataFrame:
    if "time" not in declared_schema.names:
        return raw_df.select(*declared_schema.names)
    date_column = "event_date" if "event_date" in raw_df.columns else "time"
    return raw_df.select(
        *declared_schema.names, F.col(date_column).cast("date").alias("event_date")
    )
