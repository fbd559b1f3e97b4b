"""Date ranges and date filters."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def before(cls, as_of: date, days: int | None = None) -> Period:
        """Return the last ``days`` complete days before ``as_of``, or all of them if ``None``."""
        first = None if days is None else as_of - timedelta(days)
        return cls(first, as_of - timedelta(1))

    @classmethod
    def starting(cls, first: date, days: int) -> Period:
        """Return a period of ``days`` consecutive days starting on ``first``."""
        return cls(first, first + timedelta(days - 1))

    def dates(self) -> list[date]:
        """List every date in the period. Both bounds must be set."""
        if self.first is None or self.last is None:
            raise ValueError(f"{self} needs both a first and a last day")
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def holds(self) -> Column:
        """Return an ``event_date`` predicate that enables pruning of date-partitioned logs."""
        bounds = {">=": self.first, "<=": self.last}
        predicates = [
            f"event_date {op} DATE '{day}'" for op, day in bounds.items() if day
        ]
        return F.expr(" AND ".join(predicates) or "true")


ALL_TIME = Period()


def day_literal(day: date) -> Column:
    """Return a date literal. ``lit`` fails on years before 1000, which unset device clocks report."""
    return F.expr(f"DATE '{day.isoformat()}'")


def event_date_in(days: Collection[date]) -> Column:
    """Return a predicate matching rows whose ``event_date`` is in ``days``."""
    if not days:
        return F.lit(False)
    # Unlike the IN list, the range predicate is also pushed down for logs with no stored date column.
    return (
        F.col("event_date").isin(*map(day_literal, days))
        & Period(min(days), max(days)).holds()
    )
