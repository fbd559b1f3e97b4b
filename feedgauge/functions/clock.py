"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. Subtracting timestamps and adding intervals
avoids that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_HOUR = 9


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def second_of_day() -> Column:
    """Return the whole seconds from midnight to a log row's time, 0 to 86,399."""
    return (F.col("time") - start_of_day(F.col("event_date"))).cast("int")


def time_at(day: Column, seconds: Column) -> Column:
    """Return the timestamp at an offset of ``seconds`` from the start of ``day``."""
    return start_of_day(day) + seconds.cast("interval second")


def epoch_seconds(time: Column) -> Column:
    """Return the whole seconds since 0001-01-01, for comparing and subtracting timestamps."""
    return (time - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")


def is_late_arrival() -> Column:
    """Return whether a log row was loaded after ``LOAD_HOUR`` on the day after its event date."""
    return F.col("loaded_at") > time_at(
        F.date_add("event_date", 1), F.lit(LOAD_HOUR * 3600)
    )


def loaded_since(cutoff: date) -> Column:
    """Return whether a log row was loaded at or after ``cutoff`` (midnight if it is a date)."""
    return F.col("loaded_at") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
