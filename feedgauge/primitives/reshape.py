"""Helpers to union and unpivot DataFrames and to add placeholder rows for expected groups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, Column] | Sequence[str]
) -> DataFrame:
    """Expand each row into one row per metric, adding ``metric`` (name) and ``value`` (double)."""
    if not isinstance(metrics, Mapping):
        metrics = {name: F.col(name) for name in metrics}
    entries = [
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))
        for name, value in metrics.items()
    ]
    return df.select("*", F.inline(F.array(*entries)))


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Expand each row per dimension, adding ``dimension`` and a string ``dimension_value``."""
    entries = [
        F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("text"))
        for name in dimensions
    ]
    return df.select(
        "*", F.inline(F.array(*entries)).alias("dimension", "dimension_value")
    )


def add_placeholder_rows(df: DataFrame, **keys: Iterable[Any] | Column) -> DataFrame:
    """Add one row per combination of the given key values, with null in all other columns.

    Aggregates skip nulls, so grouping by those keys then yields every expected group, with or
    without data, and needs no outer join. Each key accepts a list of values or an array column.
    """
    placeholders_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in keys.items():
        values_array = (
            values if isinstance(values, Column) else F.array(*map(F.lit, values))
        )
        placeholders_df = placeholders_df.withColumn(name, F.explode(values_array))
    return union_by_name(df, placeholders_df)
