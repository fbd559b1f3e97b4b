"""Tail probabilities and the log-gamma function.

The tail probabilities call Commons Math, which ships with Spark. They are intended for aggregated
rows, with one call per statistical test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Stirling's series for ln(gamma(x)), in 1/x, 1/x^3, 1/x^5, ...
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_SHIFT = 8


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's ``t`` with ``dof`` degrees of freedom."""
    t_squared, half = t * t, F.lit(0.5)
    # dof / (dof + t^2) rounds to 1 for small t and large samples; its complement keeps precision.
    central_prob = _call_commons_math(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    tail_prob = _call_commons_math(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    return F.when(t_squared < 1, 1 - central_prob).when(t_squared >= 1, tail_prob)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).when(
        z > 0, _call_commons_math("Erf", "erfc", z / math.sqrt(2))
    )


def normal_two_sided(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``|z|`` in absolute value."""
    return normal_two_sided_p_value(F.abs(z))


def log_gamma(x: Column) -> Column:
    """Compute ln(gamma(x)) for x > 0 to about 1e-12, using arithmetic that supports Spark codegen."""
    shifted = x + _STIRLING_SHIFT
    series = F.lit(0.0)
    for coefficient in reversed(_STIRLING_COEFFICIENTS):
        series = coefficient + series / (shifted * shifted)
    stirling = (shifted - 0.5) * F.log(shifted) - shifted + math.log(2 * math.pi) / 2
    rising_factorial = math.prod(
        (x + step for step in range(1, _STIRLING_SHIFT)), start=x
    )
    return stirling + series / shifted - F.log(rising_factorial)


def _call_commons_math(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return F.reflect(qualified_name, F.lit(method), *double_args).cast("double")
