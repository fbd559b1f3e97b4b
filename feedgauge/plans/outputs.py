"""Writes a job's small output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.parallel import run_concurrently
from feedgauge.sources import tables


def store_outputs(
    spark: SparkSession,
    folder: str,
    column: str,
    value: date | str,
    outputs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build the outputs concurrently and write each to the ``column = value`` partition of
    ``folder/<name>``.

    A rerun overwrites only that partition. Returns the outputs as read back from storage.
    """

    def write_output(name: str) -> DataFrame:
        df = outputs[name]()
        tables.overwrite_partition(df, f"{folder}/{name}", column, value)
        stored = tables.read_table(
            spark, f"{folder}/{name}/{column}={value}", df.schema
        )
        return stored.withColumn(column, F.lit(value)).select(*df.columns)

    return dict(
        zip(
            outputs,
            run_concurrently(spark, *(partial(write_output, name) for name in outputs)),
        )
    )
