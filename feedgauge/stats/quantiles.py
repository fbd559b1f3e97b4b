"""Distributed exact quantiles.

Spark's built-in ``percentile`` holds all distinct values of a group in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.stats.ordering import magnitude_band, value_counts, with_banded_positions


def quantile(fraction: float) -> Column:
    """Aggregate rows with position columns to the linearly interpolated quantile."""
    position = _quantile_position_sql(fraction)
    lower = _value_at_position_sql(f"floor({position})")
    upper = _value_at_position_sql(f"ceil({position})")
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def order_statistic(fraction: float) -> Column:
    """Aggregate rows with position columns to the value at position floor(``fraction`` * n)."""
    return F.expr(_value_at_position_sql(f"floor(n * {fraction}D)"))


def exact_quantiles(
    df: DataFrame, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the named quantiles of ``value`` for each group with non-null values.

    Counts per magnitude band identify the few bands that contain the values adjacent to the
    target positions, and only those bands are sorted.
    """
    positions = map(_quantile_position_sql, fractions.values())
    band_filter = F.expr(
        " OR ".join(
            f"start - 1 < {pos} AND {pos} < start + weight" for pos in positions
        )
    )
    return (
        with_banded_positions(
            value_counts(df, by), by, magnitude_band(F.col("value")), band_filter
        )
        .groupBy(*by)
        .agg(
            F.max("n").alias("n"),
            *(quantile(fraction).alias(name) for name, fraction in fractions.items()),
        )
    )


def _quantile_position_sql(fraction: float) -> str:
    return f"(n - 1) * {fraction}D"


def _value_at_position_sql(position: str) -> str:
    return f"max(if(start <= {position} AND {position} < start + weight, value, NULL))"
