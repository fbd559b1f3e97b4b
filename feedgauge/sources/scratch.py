"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgauge.parallel import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        scratch_root = tempfile.mkdtemp(prefix="feedgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a unique suffix appended."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to scratch storage so that repeated reads do not recompute it."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_scratch_root(spark)
    return run_concurrently(spark, *(partial(materialize, df) for df in dfs))
