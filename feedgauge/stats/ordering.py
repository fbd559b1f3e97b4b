"""Compute sort positions without sorting an entire sample in a single task.

Input rows have a ``value`` and a ``weight``, the number of observations the row represents. The
position columns are ``start``, the number of preceding observations in the row's group, and ``n``,
the group's total number of observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 256
_MIN_EXPONENT = -1075


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each non-null value per group as ``weight``, so that ties collapse into one row."""
    return (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count("*").alias("weight"))
    )


def magnitude_band(value: Column) -> Column:
    """Return the index of a value's band, a log-scale bucket about 0.3% wide.

    The index increases monotonically with the value. Band boundaries are fixed, so no pass over
    the data is needed, and the range of a double bounds the number of bands.
    """
    exponent = F.log2(F.abs(value)) - _MIN_EXPONENT
    band_index = F.floor(exponent * _BANDS_PER_DOUBLING)
    return F.when(value > 0, band_index).when(value < 0, -band_index).otherwise(0)


def with_positions(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add position columns using one sort per group. Use only for groups of bounded size."""
    window = Window.partitionBy(*by).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "start": F.sum("weight").over(running_window) - F.col("weight"),
            "n": F.sum("weight").over(full_window),
        }
    )


def with_banded_positions(
    df: DataFrame, by: Sequence[str], band: Column, band_filter: Column | None = None
) -> DataFrame:
    """Add position columns ordered by ``band`` and then ``value``, for groups of any size.

    Each band is sorted independently and offset by the total weight of the preceding bands. The
    result also has ``band``, a struct of the grouping columns and the band's ``number``.
    ``band_filter`` is a predicate on a band's ``start``, ``weight`` and ``n``; rows in
    non-matching bands are dropped.
    """
    banded_df = df.withColumn("band", F.struct(*by, band.alias("number")))
    band_weights_df = banded_df.groupBy("band").agg(F.sum("weight").alias("weight"))
    offsets_df = with_positions(
        band_weights_df.withColumn("value", F.col("band.number")),
        [f"band.{name}" for name in by],
    )
    if band_filter is not None:
        offsets_df = offsets_df.filter(band_filter)
    band_window = (
        Window.partitionBy("band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return banded_df.join(offsets_df.select("band", "start", "n"), "band").withColumn(
        "start", F.col("start") + F.sum("weight").over(band_window) - F.col("weight")
    )
