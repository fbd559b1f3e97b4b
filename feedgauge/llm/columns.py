"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.key_filter import CAPACITY, split_by_bloom_filter
from feedgauge.sources.scratch import materialize, unique_name

BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class JoinSides(NamedTuple):
    """A materialized lookup ``table``, rows that may match (``likely``) and rows that cannot (``absent``)."""

    table: DataFrame
    likely: DataFrame
    absent: DataFrame


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a 16-byte surrogate key that works even when ``doc_id`` is null or duplicated.

    Rows share a key only if both their id and text are equal.
    """
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty()))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression for every element in a higher-order array function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    With Spark's default, each worker can hold several copies of 10,000 documents in memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if its size is at most ``BROADCAST_BYTES``.

    Larger tables are shuffled, and adaptive query execution then splits skewed join keys.
    """
    materialized = materialize(table)
    _, size_bytes = _measure_table_size(materialized)
    return F.broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def prepare_join_sides(
    documents: DataFrame, key: Column, table: DataFrame, table_key: str
) -> JoinSides:
    """Prepare to join documents to a lookup table that matches few of them, minimizing the shuffle.

    A table of up to ``BROADCAST_BYTES`` is broadcast, so no documents are shuffled. For a larger
    table, a bounded-size Bloom filter is broadcast and only the documents that pass it are
    shuffled. If the table exceeds the filter's capacity, all documents are shuffled. All three
    strategies give the same join result.
    """
    materialized = materialize(table)
    row_count, size_bytes = _measure_table_size(materialized)
    if size_bytes <= BROADCAST_BYTES:
        return JoinSides(F.broadcast(materialized), documents, documents.limit(0))
    if row_count > CAPACITY:
        return JoinSides(materialized, documents, documents.limit(0))
    return JoinSides(
        materialized,
        *split_by_bloom_filter(documents, key, materialized.select(table_key)),
    )


def join_annotations(
    documents: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join sparse ``annotations`` to the documents and add the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, which is null for most documents.
    ``annotations`` must have at most one row per ``key``, which holds a ``row_key``.
    """
    struct_name = unique_name("found")
    lookup, candidates, unmatched = prepare_join_sides(
        documents, row_key(), annotations, "key"
    )
    annotation_structs = lookup.select(F.struct("*").alias(struct_name))
    joined = candidates.join(
        annotation_structs, row_key() == F.col(struct_name).key, "left"
    )
    all_documents = joined.union(unmatched.withColumn(struct_name, F.lit(None)))
    return all_documents.withColumns(dict(build_columns(F.col(struct_name)))).drop(
        struct_name
    )


def _measure_table_size(table: DataFrame) -> tuple[int, int]:
    """Return a table's row count and its size in bytes when serialized as JSON."""
    row_count, size_bytes = table.select(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return row_count, size_bytes or 0
