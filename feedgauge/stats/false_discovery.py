"""Benjamini-Hochberg false discovery rate correction for multiple testing.

Given m p-values in ascending order, the adjusted value at rank i is the minimum of ``p_j * m / j``
over all ranks j >= i. Null p-values are excluded from the correction and remain null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.primitives.reshape import union_by_name
from feedgauge.sources.scratch import materialize
from feedgauge.stats import SIGNIFICANCE_LEVEL
from feedgauge.stats.ordering import magnitude_band, with_banded_positions


def adjust_small_families(tests: DataFrame, family_columns: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted`` and ``rejected`` per test family, for families sized by job arguments."""
    p = F.col("p_value")
    family_window = Window.partitionBy(*family_columns)
    descending_window = family_window.orderBy(F.desc_nulls_last(p))
    m = F.count(p).over(family_window)
    scaled_p = F.try_divide(p * m, m + 1 - F.rank().over(descending_window))
    return _with_rejection_flag(
        tests.withColumn("p_adjusted", scaled_p).withColumn(
            "p_adjusted",
            F.when(p.isNotNull(), F.min("p_adjusted").over(descending_window)),
        )
    )


def adjust_all(tests: DataFrame) -> DataFrame:
    """Add ``p_adjusted`` and ``rejected`` for a single test family whose size depends on the data.

    Ranks and the running minimum are computed within each magnitude band, then across bands.
    """
    tests = materialize(tests)
    p = F.col("p_value")
    non_null_df = tests.filter(p.isNotNull()).withColumns(
        {"value": p, "weight": F.lit(1)}
    )
    ranked_df = with_banded_positions(non_null_df, [], magnitude_band(p)).withColumn(
        "scaled", p * F.col("n") / (F.col("start") + 1)
    )
    higher_bands_window = Window.orderBy(F.desc("band.number")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    upper_bounds_df = (
        ranked_df.groupBy("band")
        .agg(F.min("scaled").alias("scaled"))
        .select("band", F.min("scaled").over(higher_bands_window).alias("ceiling"))
    )
    band_running_min = F.min("scaled").over(
        Window.partitionBy("band").orderBy(F.desc(p))
    )
    adjusted_df = ranked_df.join(upper_bounds_df, "band").select(
        *tests.columns, F.least(band_running_min, "ceiling").alias("p_adjusted")
    )
    return _with_rejection_flag(union_by_name(adjusted_df, tests.filter(p.isNull())))


def _with_rejection_flag(tests: DataFrame) -> DataFrame:
    # Clamp to the raw p-value, because p * m / m can round to just below p.
    p_adjusted = F.greatest("p_adjusted", "p_value")
    return tests.withColumns(
        {"p_adjusted": p_adjusted, "rejected": p_adjusted <= SIGNIFICANCE_LEVEL}
    )
