"""Date and string formatting for reports."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_day_month(day: str) -> Column:
    """Format a date as an axis label, such as ``08-04``."""
    return F.date_format(day, "dd-MM")


def format_day_month_year(day: Column) -> Column:
    """Format a date for a title, such as ``08.04.23``."""
    return F.date_format(day, "dd.MM.yy")


def format_template(template: str) -> Column:
    """Render ``template``, replacing each ``{column}`` with its value, or ``n/a`` if null."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit("n/a")))
    return F.concat(*parts)
