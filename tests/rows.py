"""Helpers for building and writing small test tables."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.functions.actions import ctr
from feedgauge.sources.schemas import TABLES


def _make_event(
    user_id: int, time: str | datetime, loaded_at: str | datetime | None
) -> dict:
    time, loaded_at = (
        datetime.fromisoformat(str(timestamp))
        for timestamp in (time, loaded_at or time)
    )
    return dict(
        user_id=user_id, time=time, gender=0, age=20, os="iOS", loaded_at=loaded_at
    )


def feed_row(user_id, time, action="view", loaded_at=None, **overrides) -> dict:
    """Build a feed event row, using defaults for unspecified columns."""
    defaults = dict(
        post_id=1, action=action, country="Veldoria", source="ads", exp_group=1
    )
    return {**_make_event(user_id, time, loaded_at), **defaults, **overrides}


def message_row(user_id, receiver_id, time, loaded_at=None, **overrides) -> dict:
    """Build a message event row, using defaults for unspecified columns."""
    return {
        **_make_event(user_id, time, loaded_at),
        "receiver_id": receiver_id,
        **overrides,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every warehouse table and return the folder path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def simulate_uncommitted_write(source_dir: Path, target_dir: Path) -> None:
    """Copy a table's files to the staging paths where a killed write leaves completed task output."""
    task_dir = "_temporary/0/task_202401010000000000000000000000000_0001_m_000000"
    for staging_dir in (task_dir, f"_staged_killed/{task_dir}", "_staged_unpublished"):
        shutil.copytree(source_dir, target_dir / staging_dir)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_units_df(
    spark: SparkSession, groups: dict[int, list[tuple[int, int]]]
) -> DataFrame:
    """Create a DataFrame of experiment units, one per (likes, views) pair in each group."""
    units = [
        (group, counts)
        for group, group_counts in groups.items()
        for counts in group_counts
    ]
    rows = [
        (group, user_id, *map(int, counts))
        for user_id, (group, counts) in enumerate(units)
    ]
    df = make_df(spark, "exp_group int, user_id long, likes long, views long", rows)
    return df.withColumn("ctr", ctr())
