"""Reproducible fixed-size sampling of users from two experiment arms, without replacement."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.parallel import get_target_parallelism
from feedgauge.primitives.spread import MAX_BROADCAST_ROWS, salt
from feedgauge.stats.ordering import with_banded_positions

SAMPLE_SIZE = 500
REPLICATES = 10_000

_NUM_INDEX_BANDS = 4_096
_SAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class Subsamples:
    """Samples of ``size`` users per arm and ``replicate``. ``members`` is empty if ``size`` < 2."""

    size: int
    replicates: int
    members: DataFrame


def draw_subsamples(
    units_df: DataFrame,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
    seed: int = 0,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> Subsamples:
    """Draw independent uniform subsamples from rows that are unique by ``treated``, ``user_id``.

    ``size`` is capped at half the smaller arm. Users are indexed once and each replicate samples
    indices, so sampling costs ``replicates * size`` regardless of the number of users. The same
    seed produces the same samples for any row order.

    The input is scanned three times, so materialize it first if it is expensive to compute.
    """
    spark = units_df.sparkSession
    n_control, n_treatment = units_df.agg(
        F.count_if(~F.col("treated")), F.count_if("treated")
    ).first()
    size = min(size, n_control // 2, n_treatment // 2)
    if size < 2:
        return Subsamples(
            size, replicates, units_df.withColumn("replicate", F.lit(0)).limit(0)
        )

    indices_df = (
        spark.range(
            1,
            replicates + 1,
            numPartitions=min(get_target_parallelism(spark), replicates),
        )
        .mapInArrow(
            partial(
                _draw_sample_indices,
                controls=n_control,
                treated=n_treatment,
                size=size,
                seed=seed,
            ),
            "replicate int, numbers array<long>",
        )
        .select("replicate", F.explode("numbers").alias("number"))
    )
    # The planner underestimates the exploded indices and would broadcast them without a hint.
    join_strategy = (
        "broadcast" if n_control + n_treatment <= broadcast_rows else "merge"
    )
    members_df = indices_df.join(
        _index_users(units_df, n_control).hint(join_strategy), "number"
    ).drop("number")
    return Subsamples(size, replicates, members_df)


def _index_users(units_df: DataFrame, controls: int) -> DataFrame:
    """Add ``number``, a contiguous zero-based index determined by user ID, with controls first."""
    users_df = units_df.select(
        F.struct("*").alias("unit"),
        "treated",
        F.col("user_id").alias("value"),
        F.lit(1).alias("weight"),
    )
    ranked_df = with_banded_positions(
        users_df, ["treated"], salt("value", salts=_NUM_INDEX_BANDS)
    )
    user_index = F.col("start") + F.when(F.col("treated"), controls).otherwise(0)
    return ranked_df.select("unit.*", user_index.alias("number"))


def _draw_sample_indices(
    batches: Iterator[pa.RecordBatch], controls: int, treated: int, size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``size`` distinct user indices from each arm for every replicate."""

    def sample_replicate(replicate: int) -> np.ndarray:
        rng = np.random.default_rng([replicate, seed % 2**64])
        sample_arm = partial(rng.choice, size=size, replace=False, shuffle=False)
        return np.concatenate([sample_arm(controls), controls + sample_arm(treated)])

    for batch in batches:
        for offset in range(0, batch.num_rows, _SAMPLES_PER_BATCH):
            replicate_ids = (
                batch["id"].slice(offset, _SAMPLES_PER_BATCH).cast(pa.int32())
            )
            indices = [
                sample_replicate(replicate) for replicate in replicate_ids.to_pylist()
            ]
            yield pa.record_batch({"replicate": replicate_ids, "numbers": indices})
