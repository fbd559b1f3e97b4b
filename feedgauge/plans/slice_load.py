"""Slice table jobs: the daily load, backfills and reprocessing of late-arriving events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.clock import is_late_arrival, loaded_since
from feedgauge.operators.slices import compare_slices, compute_daily_slices
from feedgauge.period import Period, event_date_in
from feedgauge.plans.progress import ProgressTracker
from feedgauge.primitives.reshape import union_by_name
from feedgauge.sources.scratch import materialize
from feedgauge.sources.slice_table import SliceTable
from feedgauge.sources.tables import collect_event_dates
from feedgauge.sources.warehouse import Warehouse


def load_day(warehouse: Warehouse, as_of: date, table: SliceTable) -> DataFrame:
    """Overwrite the slices for the day before ``as_of`` and return them."""
    period = Period.before(as_of, days=1)
    table.replace_day(period.last, _compute_slices(warehouse, period.holds()))
    return table.read().filter(period.holds())


def backfill(
    warehouse: Warehouse,
    as_of: date,
    table: SliceTable,
    first_date: date | None = None,
    days_per_step: int = 31,
) -> DataFrame:
    """Load every day from ``first_date`` through the day before ``as_of`` and return the slices.

    Days are written in batches and progress is recorded after each one, so an interrupted backfill
    resumes where it stopped. Rerunning a completed backfill reloads all of its days.
    """
    period = Period(first_date, Period.before(as_of).last)
    progress = ProgressTracker.unfinished(
        warehouse.spark,
        f"{table.path}/_backfills/{first_date or 'start'}_{period.last}",
    )
    source_days = _find_matching_dates(warehouse, period.holds())
    completed_days = progress.finished()
    pending_days = [day for day in source_days if str(day) not in completed_days]
    for offset in range(0, len(pending_days), days_per_step):
        batch = pending_days[offset : offset + days_per_step]
        table.replace(_compute_slices(warehouse, event_date_in(batch)))
        progress.record(*map(str, batch))
    table.replace_with_nothing(
        {day for day in table.days() if day in period} - set(source_days)
    )
    progress.close()
    return table.read().filter(period.holds())


def load_without_late_rows(
    warehouse: Warehouse, as_of: date, table: SliceTable
) -> None:
    """Load each day before ``as_of`` as its original daily load would have, excluding late rows."""
    table.replace(
        _compute_slices(warehouse, Period.before(as_of).holds() & ~is_late_arrival())
    )


def repair_late_days(
    warehouse: Warehouse, as_of: date, table: SliceTable, since: datetime = datetime.min
) -> DataFrame:
    """Recompute days before ``as_of`` that have late rows and return the added or changed slices.

    Pass the time of the previous repair as ``since`` to skip days with no newer late rows. Only
    days whose recomputed slices differ from the stored ones are overwritten.
    """
    late_row_filter = (
        Period.before(as_of).holds() & is_late_arrival() & loaded_since(since)
    )
    late_day_filter = event_date_in(_find_matching_dates(warehouse, late_row_filter))
    compared = materialize(
        compare_slices(
            _compute_slices(warehouse, late_day_filter),
            table.read().filter(late_day_filter),
        )
    )
    changes = compared.filter(F.col("change_type").isNotNull())
    if changed_days := collect_event_dates(changes):
        table.replace(compared.filter(event_date_in(changed_days)))
    return changes


def _compute_slices(warehouse: Warehouse, predicate: Column) -> DataFrame:
    return compute_daily_slices(
        warehouse.feed().filter(predicate), warehouse.messages().filter(predicate)
    )


def _find_matching_dates(warehouse: Warehouse, predicate: Column) -> list[date]:
    return collect_event_dates(
        union_by_name(warehouse.feed(), warehouse.messages()).filter(predicate)
    )
