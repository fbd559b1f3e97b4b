"""Two-sample t-tests computed from moments, which Spark partially aggregates before the shuffle.

The tests return the grouping columns, ``n_control``, ``n_treatment``, ``mean_control``,
``mean_treatment``, ``t`` (control minus treatment), ``df``, the two-sided ``p_value`` and
``significant``. Null values are ignored. The last four columns are null if either arm has fewer
than two values or both arms have zero variance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.probability import t_two_sided_p_value
from feedgauge.stats import SIGNIFICANCE_LEVEL


class TStatistic(NamedTuple):
    """A t statistic and its degrees of freedom."""

    t: Column
    df: Column


def moments(value: Column) -> Column:
    """Aggregate non-null values into a struct of ``n``, ``mean`` and sample ``variance``."""
    n = F.count(value)
    # Merging partial variances introduces floating-point error even when all values are equal.
    variance = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_samp(value))
    return F.struct(
        n.alias("n"),
        F.avg(value).alias("mean"),
        F.when(n > 1, variance).alias("variance"),
    )


def arm_moments(value: Column) -> list[Column]:
    """Return each arm's ``moments`` aggregate, aliased as ``control`` and ``treatment``."""
    treated = F.col("treated")
    return [
        moments(F.when(~treated, value)).alias("control"),
        moments(F.when(treated, value)).alias("treatment"),
    ]


def variance_of_mean(sample_moments: Column) -> Column:
    """Compute the squared standard error of the mean from a sample's ``moments``."""
    return F.try_divide(sample_moments["variance"], sample_moments["n"])


def welch(a: Column, b: Column) -> TStatistic:
    """Compute the unequal-variance t statistic from two samples' ``moments`` (Welch, 1947)."""
    se2_a = variance_of_mean(a)
    se2_b = variance_of_mean(b)
    dof = (se2_a + se2_b) ** 2 / (se2_a**2 / (a["n"] - 1) + se2_b**2 / (b["n"] - 1))
    return _compute_t_statistic(a, b, se2_a + se2_b, dof)


def student(a: Column, b: Column) -> TStatistic:
    """Compute the pooled-variance t statistic from two samples' ``moments``."""
    dof = a["n"] + b["n"] - 2
    sum_of_squares = (a["n"] - 1) * a["variance"] + (b["n"] - 1) * b["variance"]
    squared_std_error = F.when(
        sum_of_squares.isNotNull(), sum_of_squares / dof * (1 / a["n"] + 1 / b["n"])
    )
    return _compute_t_statistic(a, b, squared_std_error, dof)


def welch_test(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's t-test on ``value`` per group."""
    return compare_moments(rows.groupBy(*by).agg(*arm_moments(F.col("value"))), welch)


def student_test(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Student's t-test on ``value`` per group."""
    return compare_moments(rows.groupBy(*by).agg(*arm_moments(F.col("value"))), student)


def compare_moments(
    moments_df: DataFrame, method: Callable[[Column, Column], TStatistic]
) -> DataFrame:
    """Apply ``welch`` or ``student`` to rows with ``control`` and ``treatment`` moments."""
    control = F.col("control")
    treatment = F.col("treatment")
    return (
        moments_df.withColumns(
            {
                "n_control": control["n"],
                "n_treatment": treatment["n"],
                "mean_control": control["mean"],
                "mean_treatment": treatment["mean"],
                **method(control, treatment)._asdict(),
            }
        )
        .drop("control", "treatment")
        .withColumn("p_value", t_two_sided_p_value(F.col("t"), F.col("df")))
        .withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _compute_t_statistic(
    a: Column, b: Column, squared_std_error: Column, dof: Column
) -> TStatistic:
    is_defined = squared_std_error > 0
    t = (a["mean"] - b["mean"]) / F.sqrt(squared_std_error)
    return TStatistic(F.when(is_defined, t), F.when(is_defined, dof))
