"""Parallelism helpers for workloads where Spark's defaults underutilize the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

ROWS_PER_TASK = 1_000_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages with small inputs.

    Adaptive query execution (AQE) sizes tasks by input bytes and would coalesce such a stage into
    one task. The current core count is unreliable under dynamic allocation, so the configured
    number of shuffle partitions is also taken into account.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions, 2)


def estimate_num_partitions(rows: int) -> int:
    """Estimate the partitions needed to group or sort ``rows`` rows in a few hundred MB per task."""
    return max(rows - 1, 0) // ROWS_PER_TASK + 1


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least the number needed for ``rows``.

    Use only with a session that is not shared concurrently, such as a micro-batch's session.
    """
    original_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    spark.conf.set(
        _SHUFFLE_PARTITIONS, max(original_partitions, estimate_num_partitions(rows))
    )
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that their small final stages do not leave the
    cluster idle. Wait for all steps to finish, then raise the first failure in step order.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
