"""Binomial counts for experiment units, treating each view as a Bernoulli trial for a like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_trial_counts(units: DataFrame) -> DataFrame:
    """Count ``users`` per group and combination of ``hits`` (liked views) and ``misses``.

    Units without views are excluded, and likes are capped at views.
    """
    hits = F.least("likes", "views")
    return (
        units.filter(F.col("views") > 0)
        .groupBy(
            "exp_group", hits.alias("hits"), (F.col("views") - hits).alias("misses")
        )
        .agg(F.count("*").alias("users"))
    )
