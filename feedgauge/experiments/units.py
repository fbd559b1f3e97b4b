"""The per-user unit table used by all experiment tests, and the metrics derived from it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.actions import ctr, like_and_view_counts, pooled_ctr
from feedgauge.functions.arithmetic import safe_divide, sum_or_zero, totals
from feedgauge.period import Period
from feedgauge.primitives.reshape import unpivot_dimensions, add_placeholder_rows
from feedgauge.primitives.spread import join_summary

UNIT_KEYS = ("exp_group", "user_id")
DEFAULT_SMOOTHING_ALPHA = 5


class Pair(NamedTuple):
    """Two experiment groups to compare."""

    control: int
    treatment: int

    def column(self) -> Column:
        """Return the pair as a struct of ``control_group`` and ``treatment_group``."""
        control, treatment = self
        return F.expr(
            f"struct({control:d} AS control_group, {treatment:d} AS treatment_group)"
        )


def get_group_ids(pairs: Sequence[Pair]) -> list[int]:
    """Return the sorted, distinct group ids that appear in the pairs."""
    return sorted({group for pair in pairs for group in pair})


def build_unit_table(
    feed: DataFrame, groups: Collection[int] | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``likes``, ``views`` and ``ctr`` per unit for the given groups.

    If ``groups`` is None, all groups are included, even the null group. ``split_by`` lists
    additional grouping columns; a user gets one row per combination of their values.
    """
    if groups is not None:
        feed = feed.filter(F.col("exp_group").isin(*groups))
    return (
        feed.groupBy(*UNIT_KEYS, *split_by)
        .agg(*like_and_view_counts())
        .withColumn("ctr", ctr())
    )


def build_segment_units(
    feed: DataFrame, groups: Collection[int], dimensions: Sequence[str]
) -> DataFrame:
    """Build a unit table per ``dimension`` and ``dimension_value`` from that segment's rows."""
    # Repartition by user first so the unpivoted rows are aggregated without another shuffle.
    units = build_unit_table(feed, groups, dimensions).repartition("user_id")
    return (
        unpivot_dimensions(units, dimensions)
        .groupBy("dimension", "dimension_value", *UNIT_KEYS)
        .agg(*totals("likes", "views"))
        .withColumn("ctr", ctr())
    )


def build_cumulative_units(
    feed: DataFrame, groups: Collection[int], period: Period
) -> DataFrame:
    """Build a cumulative snapshot of the unit table for each ``through_date`` in the period."""
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("event_date")
    next_event_date = F.lead("event_date").over(unit_window)
    valid_through = F.coalesce(F.date_sub(next_event_date, 1), F.lit(period.last))
    return (
        build_unit_table(feed.filter(period.holds()), groups, ["event_date"])
        .select(
            *UNIT_KEYS,
            F.sum("likes").over(unit_window).alias("likes"),
            F.sum("views").over(unit_window).alias("views"),
            F.sequence("event_date", valid_through).alias("through_date"),
        )
        .withColumn("through_date", F.explode("through_date"))
        .withColumn("ctr", ctr())
    )


def assign_arms(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Emit each row once per ``pair`` containing its group, with ``treated`` marking its arm."""
    arms_by_group = defaultdict(list)
    for pair in dict.fromkeys(pairs):
        for group, treated in zip(pair, (False, True)):
            arm = F.struct(pair.column().alias("pair"), F.lit(treated).alias("treated"))
            arms_by_group[group].append(arm)
    group_cases = [
        F.when(F.col("exp_group") == group, F.array(*arms))
        for group, arms in arms_by_group.items()
    ]
    return units.select("*", F.inline(F.coalesce(*group_cases)))


def add_pair_placeholders(arms: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Add a placeholder row for each pair, so that pairs without users are reported too."""
    return add_placeholder_rows(arms, pair=[pair.column() for pair in pairs])


def with_group_ctr(units: DataFrame, groups: Collection[int]) -> DataFrame:
    """Filter units to the given groups and add each group's pooled CTR as ``global_ctr``."""
    units = units.filter(F.col("exp_group").isin(*groups))
    group_ctrs = units.groupBy("exp_group").agg(pooled_ctr().alias("global_ctr"))
    return join_summary(units, group_ctrs, ["exp_group"])


def with_smoothed_ctr(
    units: DataFrame, groups: Collection[int], alpha: float = DEFAULT_SMOOTHING_ALPHA
) -> DataFrame:
    """Add ``smoothed_ctr``, each unit's CTR shrunk toward its group's by ``alpha`` pseudo-views."""
    smoothed_ctr = safe_divide(
        F.col("likes") + alpha * F.col("global_ctr"), F.col("views") + alpha
    )
    return with_group_ctr(units, groups).withColumn("smoothed_ctr", smoothed_ctr)


def compute_control_ctrs(arms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the pooled CTR of the control arm for each comparison."""
    is_control = ~F.col("treated")
    return arms.groupBy(*by).agg(
        safe_divide(
            sum_or_zero("likes", is_control), sum_or_zero("views", is_control)
        ).alias("control_ctr")
    )


def linearized_likes() -> Column:
    """Return a unit's likes minus the likes expected from its views at the control CTR."""
    return F.col("likes") - F.col("control_ctr") * F.col("views")


def with_linearized_likes(arms: DataFrame, by: Sequence[str] = ("pair",)) -> DataFrame:
    """Add ``control_ctr`` and ``lin_likes``. Intended for a small number of comparisons."""
    return join_summary(arms, compute_control_ctrs(arms, by), by).withColumn(
        "lin_likes", linearized_likes()
    )
