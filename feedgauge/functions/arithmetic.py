"""Division, rounding and sum helpers that follow the reports' conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null instead of infinity or an error when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def rounded(value: Column, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimal places, scaling in double precision.

    ``round`` and ``bround`` use the decimal representation instead and differ at values like 1.015.
    """
    return F.rint(value * 10**digits) / 10**digits


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round to two decimal places."""
    return rounded(safe_divide(numerator, denominator))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimal places."""
    return rounded(safe_divide(part, whole) * 100)


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum a count column over the rows matching ``where``, if given, returning 0 instead of null."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value_col if where is None else F.when(where, value_col)), F.lit(0)
    )


def totals(*names: str) -> list[Column]:
    """Return ``sum_or_zero`` of each named column, aliased to the same name."""
    return [sum_or_zero(name).alias(name) for name in names]
