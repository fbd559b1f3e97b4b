"""Reporting date and experiment parameters for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from feedgauge.experiments.units import Pair
from feedgauge.period import Period


@dataclass(frozen=True)
class Scope:
    """Reports run on the morning of ``as_of``. The A/A test compares ``aa_pair`` over
    ``aa_period``. A/B tests compare ``pairs`` over ``test_period``; ``pair`` is analyzed in detail.
    """

    as_of: date = date(2023, 4, 15)
    aa_period: Period = Period(date(2023, 3, 25), date(2023, 3, 31))
    aa_pair: Pair = Pair(2, 3)
    test_period: Period = Period(date(2023, 4, 1), date(2023, 4, 7))
    pair: Pair = Pair(control=1, treatment=2)
    pairs: Sequence[Pair] = (Pair(control=0, treatment=3), Pair(control=1, treatment=2))

    @property
    def yesterday(self) -> Period:
        """The last complete day before ``as_of``."""
        return Period.before(self.as_of, days=1)

    @property
    def last_two_days(self) -> Period:
        """The last two complete days before ``as_of``."""
        return Period.before(self.as_of, days=2)

    @property
    def last_week(self) -> Period:
        """The last seven complete days before ``as_of``."""
        return Period.before(self.as_of, days=7)


DEFAULT_SCOPE = Scope()
