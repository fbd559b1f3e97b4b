"""Sessionization and active time.

An action's gap is the number of whole seconds since the same user's previous action that day, or
0 for the first action. A gap of 0 or above the timeout starts a session, so sessions are split at
midnight and two actions in the same second belong to different sessions. Gaps below the timeout
count as active time. A gap equal to the timeout continues the session but adds no active time.

These operators never sort raw actions. Each user-day is first aggregated to distinct seconds or
fixed-width time slots, which bounds the work per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.functions.arithmetic import sum_or_zero, totals
from feedgauge.functions.clock import second_of_day, time_at
from feedgauge.parallel import get_target_parallelism
from feedgauge.primitives.spread import deduplicate_with_counts, repeat_rows

USER_DAY_KEY = ("user_id", "event_date")

_WORD_BITS = 64
_WORDS_PER_SLOT = 5
_MAX_INLINE_COPIES = 16


@dataclass(frozen=True)
class SessionRule:
    """Sessionization rule, where ``limit`` is the inactivity timeout in seconds."""

    limit: int = 20 * 60

    def __post_init__(self) -> None:
        if self.limit < 1:
            raise ValueError("the session limit must be at least one second")

    @property
    def slot_seconds(self) -> int:
        """Time slot width, chosen so that every gap within a slot is below the timeout."""
        return min(self.limit, _WORDS_PER_SLOT * _WORD_BITS)

    def starts_session(self, gap: Column) -> Column:
        """Return whether a gap starts a session. A null gap marks the day's first action."""
        return gap.isNull() | (gap == 0) | (gap > self.limit)

    def active_seconds(self, gap: Column) -> Column:
        """Return the active time a gap contributes, in seconds."""
        return F.when(gap < self.limit, gap).otherwise(0)


DEFAULT_SESSION_RULE = SessionRule()


def slot_tallies(
    actions: DataFrame,
    counts: Mapping[str, Column] | None = None,
    rule: SessionRule = DEFAULT_SESSION_RULE,
) -> DataFrame:
    """Compute the action count, first and last second, and a bitmap of occupied seconds per user,
    day and time slot. ``counts`` maps additional output columns to the conditions they count.

    All aggregates are fixed-size and mergeable, so Spark partially aggregates them before the
    shuffle and results from separate batches can be merged later.
    """
    second = F.col("second")
    slot_offset = second % rule.slot_seconds
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot_offset % _WORD_BITS
    )
    bitmap_aggs = [
        F.bit_or(
            F.when(F.floor(slot_offset / _WORD_BITS) == word, bit_mask).otherwise(0)
        ).alias(name)
        for word, name in enumerate(_bitmap_columns())
    ]
    return (
        actions.withColumn("second", second_of_day())
        .groupBy(*USER_DAY_KEY, (second - slot_offset).alias("slot"))
        .agg(
            F.count("*").alias("actions"),
            F.min(second).alias("first_second"),
            F.max(second).alias("last_second"),
            *bitmap_aggs,
            *(
                F.count_if(condition).alias(name)
                for name, condition in (counts or {}).items()
            ),
        )
    )


def merge_slot_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates from multiple batches into one row per user, day and slot."""
    # Partition by user-day, not slot, so ``aggregate_sessions_from_slots`` reuses the shuffle.
    # These rows compress so well that AQE would coalesce too many of them into one task.
    by_user_day = tallies.repartition(
        get_target_parallelism(tallies.sparkSession), *USER_DAY_KEY
    )
    return by_user_day.groupBy(*USER_DAY_KEY, "slot").agg(
        *totals("actions"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        *(F.bit_or(name).alias(name) for name in _bitmap_columns()),
    )


def aggregate_sessions_from_slots(
    slots: DataFrame,
    counts: Sequence[str] = (),
    rule: SessionRule = DEFAULT_SESSION_RULE,
) -> DataFrame:
    """Roll up slot aggregates to ``actions``, ``sessions`` and ``active_seconds`` per user-day."""
    gap = F.col("gap")
    distinct_seconds = sum(F.bit_count(name) for name in _bitmap_columns())
    session_starts = (
        rule.starts_session(gap).cast("int")
        + F.col("actions")
        - F.col("seconds_in_use")
    )
    intra_slot_seconds = F.col("last_second") - F.col("first_second")
    # Count the set bits first to keep the bitmap columns out of the window sort.
    return (
        slots.withColumn("seconds_in_use", distinct_seconds)
        .withColumn(
            "gap",
            F.col("first_second") - F.lag("last_second").over(_user_day_window("slot")),
        )
        .groupBy(*USER_DAY_KEY)
        .agg(
            *totals("actions"),
            sum_or_zero(session_starts).alias("sessions"),
            sum_or_zero(rule.active_seconds(gap) + intra_slot_seconds).alias(
                "active_seconds"
            ),
            *totals(*counts),
        )
    )


def aggregate_user_day_sessions(
    actions: DataFrame,
    counts: Mapping[str, Column] | None = None,
    rule: SessionRule = DEFAULT_SESSION_RULE,
) -> DataFrame:
    """Compute ``actions``, ``sessions``, ``active_seconds`` and any ``counts`` per user-day."""
    return aggregate_sessions_from_slots(
        slot_tallies(actions, counts, rule), list(counts or ()), rule
    )


def flag_session_starts(
    actions: DataFrame, rule: SessionRule = DEFAULT_SESSION_RULE
) -> DataFrame:
    """Return every action with ``previous_time``, ``gap_minutes`` and ``session_start``.

    Ties within the same second are ordered by ``action``, nulls first.
    """
    second, copies = F.col("second"), F.col("copies")
    action_seconds = actions.select(
        *USER_DAY_KEY, second_of_day().alias("second"), "action"
    )
    deduplicated = deduplicate_with_counts(action_seconds)
    # Only the first occurrence needs a lag; each duplicate is preceded by an identical row.
    duplicate_lags = F.array_repeat(
        second, (F.least(copies, F.lit(_MAX_INLINE_COPIES)) - 1).cast("int")
    )
    inline_rows = deduplicated.withColumn(
        "previous", F.lag(second).over(_user_day_window("second", "action"))
    ).withColumn("previous", F.explode(F.concat(F.array("previous"), duplicate_lags)))
    overflow = deduplicated.withColumns(
        {"copies": copies - _MAX_INLINE_COPIES, "previous": second}
    )
    overflow_rows = repeat_rows(
        overflow.filter(copies > 0), "copies", [*USER_DAY_KEY, "second"]
    )

    gap = F.coalesce(second - F.col("previous"), F.lit(0))
    return inline_rows.unionByName(overflow_rows.drop("copy")).select(
        "user_id",
        time_at(F.col("event_date"), second).alias("time"),
        "action",
        time_at(F.col("event_date"), F.col("previous")).alias("previous_time"),
        (gap / 60).alias("gap_minutes"),
        rule.starts_session(gap).alias("session_start"),
    )


def list_sessions(
    actions: DataFrame, rule: SessionRule = DEFAULT_SESSION_RULE
) -> DataFrame:
    """Return one row per session, numbered from 1 within each user-day."""
    action_seconds = actions.select(*USER_DAY_KEY, second_of_day().alias("second"))
    sessions = (
        _split_session_fragments(deduplicate_with_counts(action_seconds), rule)
        .groupBy(*USER_DAY_KEY, "session_no")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("actions"),
            *totals("active_seconds"),
            F.max("copies").alias("copies"),
        )
    )
    return repeat_rows(sessions, "copies", [*USER_DAY_KEY, "session_no"]).select(
        *USER_DAY_KEY,
        (F.col("session_no") + F.col("copy")).alias("session_no"),
        time_at(F.col("event_date"), F.col("first_second")).alias("started_at"),
        time_at(F.col("event_date"), F.col("last_second")).alias("ended_at"),
        "actions",
        "active_seconds",
    )


def count_gaps(actions: DataFrame) -> DataFrame:
    """Count ``gaps`` per day and length in seconds. A user's first daily action has a null gap."""
    # A day has 86,400 seconds, which bounds both the collected set and the distinct gap lengths.
    user_days = actions.groupBy(*USER_DAY_KEY).agg(
        F.count("*").alias("actions"),
        F.sort_array(F.collect_set(second_of_day())).alias("seconds"),
    )
    seconds = F.col("seconds")
    gap_lengths = F.transform(seconds, lambda second, i: second - F.get(seconds, i - 1))
    duplicate_count = F.col("actions") - F.size(seconds)
    return (
        user_days.select(
            "event_date",
            duplicate_count.alias("repeats"),
            F.array_append(gap_lengths, 0).alias("gap"),
        )
        .withColumn("gap", F.explode("gap"))
        .groupBy("event_date", "gap")
        .agg(
            sum_or_zero(F.when(F.col("gap") == 0, F.col("repeats")).otherwise(1)).alias(
                "gaps"
            )
        )
        .filter(F.col("gaps") > 0)
    )


def compute_gap_quantiles(gap_counts: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute daily quantiles of the gap between actions from the output of ``count_gaps``."""
    estimates = F.percentile(
        "gap", [percent / 100 for percent in percents], F.col("gaps")
    )
    return (
        gap_counts.filter(F.col("gap").isNotNull())
        .groupBy("event_date")
        .agg(sum_or_zero("gaps").alias("n"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(percents)))
        .select("event_date", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("event_date", "percent", "n", "estimate")
    )


def count_sessions_by_timeout(
    gap_counts: DataFrame, timeout_minutes: Sequence[int]
) -> DataFrame:
    """Compute daily sessions and active time for each timeout from the output of ``count_gaps``."""
    gap, count = F.col("gap"), F.col("gaps")

    def build_timeout_metrics(minutes: int) -> Column:
        rule = SessionRule(60 * minutes)
        return F.struct(
            F.lit(minutes).alias("limit_minutes"),
            sum_or_zero(count, rule.starts_session(gap)).alias("sessions"),
            sum_or_zero(count * rule.active_seconds(gap)).alias("active_seconds"),
        )

    daily = gap_counts.groupBy("event_date").agg(
        F.array(*map(build_timeout_metrics, timeout_minutes)).alias("outcomes")
    )
    return daily.select("event_date", F.inline("outcomes"))


def _split_session_fragments(deduplicated: DataFrame, rule: SessionRule) -> DataFrame:
    """Split each deduplicated row into single-action session fragments.

    A row's first occurrence may continue the current session, and its last duplicate starts the
    next one. Duplicates in between each form their own session and are kept as a single fragment
    with a ``copies`` count.
    """
    row_count = F.col("copies")
    gap = F.col("gap")
    last_session_no = F.col("last_no")
    cumulative_window = _user_day_window("second").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_gaps = deduplicated.withColumn(
        "gap", F.col("second") - F.lag("second").over(_user_day_window("second"))
    )
    session_starts = rule.starts_session(gap).cast("int") + row_count - 1
    numbered = with_gaps.withColumn(
        "last_no", F.sum(session_starts).over(cumulative_window)
    )

    def build_fragment(
        session_no: Column, active_seconds: Column, copies: Column
    ) -> Column:
        return F.struct(
            session_no.alias("session_no"),
            active_seconds.alias("active_seconds"),
            copies.cast("long").alias("copies"),
        )

    first = build_fragment(
        last_session_no - row_count + 1, rule.active_seconds(gap), F.lit(1)
    )
    middle = build_fragment(last_session_no - row_count + 2, F.lit(0), row_count - 2)
    last = build_fragment(last_session_no, F.lit(0), F.lit(1))
    fragments = (
        F.when(row_count == 1, F.array(first))
        .when(row_count == 2, F.array(first, last))
        .otherwise(F.array(first, middle, last))
    )
    return numbered.select(*USER_DAY_KEY, "second", F.inline(fragments))


def _user_day_window(*order: str) -> WindowSpec:
    return Window.partitionBy(*USER_DAY_KEY).orderBy(*order)


def _bitmap_columns() -> list[str]:
    return [f"seconds_{word}" for word in range(_WORDS_PER_SLOT)]
