"""Skew-resistant joins and row expansion, for data where one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.parallel import get_target_parallelism
from feedgauge.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
NUM_SALTS = 256

_COPIES_PER_CHUNK = 65_536


def salt(*columns: str, salts: int = NUM_SALTS) -> Column:
    """Return a deterministic salt in ``[0, salts)`` for splitting the rows of a hot key."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count ``df``, and broadcast it if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``copies``. Duplicates are combined map-side."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [F.equal_null(name, alias) for name, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary_df`` to every matching row of ``df``.

    Adaptive query execution broadcasts the summary if it is small, and otherwise splits skewed
    partitions. Without join keys, the summary must be a single row.
    """
    if on:
        return join_null_safe(df, summary_df, on, "left")
    summary_struct = summary_df.select(F.struct("*")).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def join_salted(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Inner-join rows with low-cardinality keys to a lookup table that is too large to broadcast.

    Rows are salted by hashing ``salt_col``, and the lookup table is replicated once per salt.
    """
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    salted_df = df.withColumn("_salt", salt(salt_col))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"]).drop("_salt")


def repeat_rows(
    df: DataFrame, count_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    Counts must be positive. Large counts are split into chunks that separate tasks expand.
    """
    num_partitions = get_target_parallelism(df.sparkSession)
    last_index = F.col(count_col).cast("long") - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(_COPIES_PER_CHUNK)
    )
    chunks_df = df.withColumn("_start", F.explode(chunk_starts)).repartition(
        num_partitions, *partition_by, "_start"
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return chunks_df.withColumn("copy", F.explode(copy_indices)).drop("_start")
