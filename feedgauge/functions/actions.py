"""Predicates and aggregates for like, view and message actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import safe_divide


def is_like() -> Column:
    """Return whether the action is exactly ``like``."""
    return F.col("action") == "like"


def is_view() -> Column:
    """Return whether the action is exactly ``view``."""
    return F.col("action") == "view"


def is_message() -> Column:
    """Return whether the action is a non-null value other than ``like`` or ``view``.

    Unknown feed actions count as messages.
    """
    return ~F.col("action").isin("like", "view")


def action_kind() -> Column:
    """Classify the action as ``like``, ``view`` or ``message``; null for a null action."""
    return F.when(is_message(), "message").otherwise(F.col("action"))


def like_and_view_counts() -> list[Column]:
    """Return aggregate expressions that count ``likes`` and ``views`` in log rows."""
    return [F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")]


def ctr() -> Column:
    """Return ``likes`` divided by ``views``, or null if there are no views."""
    return safe_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return total likes divided by total views, which differs from the mean of per-row CTRs."""
    return safe_divide(F.sum("likes"), F.sum("views"))
