"""Tests for the slice table's daily load, backfill and late-data repair."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from feedgauge.operators.slices import compute_daily_slices
from feedgauge.plans import slice_load
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.scratch import unique_name
from feedgauge.sources.slice_table import SliceTable
from tests.compare import assert_same_rows
from tests.rows import feed_row
from tests.small_app import AS_OF, FEED, TABLES, MESSAGES, YESTERDAY, YESTERDAYS_SLICES


@pytest.fixture
def table(spark, tmp_path):
    return SliceTable(spark, unique_name("slices"), str(tmp_path / "the slices"))


def list_data_files(tmp_path: Path, day: str) -> set[Path]:
    return set(tmp_path.glob(f"the slices/event_date={day}/*.parquet"))


def compute_all_slices(warehouse):
    return compute_daily_slices(warehouse.feed(), warehouse.messages())


def test_load_writes_expected_slices_to_catalog_table(spark, warehouse_of, table):
    assert_same_rows(
        slice_load.load_day(warehouse_of(**TABLES), AS_OF, table), YESTERDAYS_SLICES
    )
    assert spark.sql(f"SELECT sum(views) FROM {table.name}").first()[0] == 12


def test_rerun_overwrites_only_target_partition(warehouse_of, table, tmp_path):
    warehouse = warehouse_of(**TABLES)
    earlier_rows = slice_load.load_day(warehouse, YESTERDAY, table).collect()
    earlier_files = list_data_files(tmp_path, "2024-01-29")
    for _ in range(2):
        slice_load.load_day(warehouse, AS_OF, table)
    assert_same_rows(table.read(), earlier_rows + YESTERDAYS_SLICES)

    assert slice_load.load_day(warehouse_of(), AS_OF, table).isEmpty()
    assert_same_rows(table.read(), earlier_rows)
    assert earlier_files and list_data_files(tmp_path, "2024-01-29") == earlier_files


def test_failed_rerun_preserves_existing_partition(warehouse_of, table):
    warehouse = warehouse_of(**TABLES)
    slice_load.load_day(warehouse, AS_OF, table)
    failing_df = compute_all_slices(warehouse).filter(
        "raise_error('executor lost ' || views) IS NULL"
    )
    with pytest.raises(Exception, match="executor lost"):
        table.replace_day(YESTERDAY, failing_df)
    assert_same_rows(table.read(), YESTERDAYS_SLICES)


def test_reregistered_table_recovers_existing_partitions(spark, warehouse_of, table):
    slice_load.load_day(warehouse_of(**TABLES), AS_OF, table)
    assert_same_rows(
        SliceTable(spark, unique_name("again"), table.path).read(), YESTERDAYS_SLICES
    )


def test_load_supports_managed_table(spark, warehouse_of):
    managed_table = SliceTable(spark, unique_name("managed"))
    assert_same_rows(
        slice_load.load_day(warehouse_of(**TABLES), AS_OF, managed_table),
        YESTERDAYS_SLICES,
    )


def test_rejects_existing_table_with_different_location_or_partitioning(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="lies at"):
        SliceTable(spark, table.name, str(tmp_path / "elsewhere"))
    unpartitioned_name = unique_name("flat")
    table.read().write.saveAsTable(unpartitioned_name)
    with pytest.raises(SchemaError, match="partitioned by event_date"):
        SliceTable(spark, unpartitioned_name)


def test_interrupted_backfill_resumes_with_missing_days(
    warehouse_of, table, tmp_path, monkeypatch
):
    warehouse = warehouse_of(**TABLES)
    original_replace = table.replace

    def interrupt_after_two_days(slices):
        original_replace(slices)
        if len(table.days()) == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace", interrupt_after_two_days)
        slice_load.backfill(warehouse, AS_OF, table, days_per_step=1)
    first_day_files = list_data_files(tmp_path, "2024-01-28")

    assert_same_rows(
        slice_load.backfill(warehouse, AS_OF, table), compute_all_slices(warehouse)
    )
    assert (
        first_day_files and list_data_files(tmp_path, "2024-01-28") == first_day_files
    )


def test_repeated_backfill_overwrites_only_its_date_range(warehouse_of, table):
    full_warehouse = warehouse_of(**TABLES)
    start_date = date(2024, 1, 29)
    slice_load.backfill(full_warehouse, AS_OF, table)
    slice_load.backfill(full_warehouse, AS_OF, table, start_date)

    slice_load.backfill(
        warehouse_of(message_actions=MESSAGES), AS_OF, table, start_date
    )
    expected_warehouse = warehouse_of(feed_actions=FEED[:1], message_actions=MESSAGES)
    assert_same_rows(table.read(), compute_all_slices(expected_warehouse))


def test_repair_rewrites_only_partitions_changed_by_late_rows(
    warehouse_of, table, tmp_path
):
    on_time_row = feed_row(2, "2024-01-28 10:00:00", loaded_at="2024-01-29 09:00:00")
    late_row = feed_row(
        1, "2024-01-29 10:00:00", loaded_at="2024-01-30 09:00:01", os=None
    )
    warehouse = warehouse_of(
        feed_actions=[*FEED, on_time_row, late_row], message_actions=MESSAGES
    )
    slice_load.load_without_late_rows(warehouse, AS_OF, table)
    unaffected_files = list_data_files(tmp_path, "2024-01-28")
    late_date = date(2024, 1, 29)

    assert slice_load.repair_late_days(
        warehouse, AS_OF, table, datetime(2024, 1, 31)
    ).isEmpty()
    assert_same_rows(
        slice_load.repair_late_days(warehouse, AS_OF, table),
        [
            (late_date, "age", "20", 2, 1, 0, 0, 0, 0, "changed"),
            (late_date, "gender", "0", 2, 1, 0, 0, 0, 0, "changed"),
            (late_date, "os", None, 1, 0, 0, 0, 0, 0, "added"),
        ],
    )
    assert_same_rows(table.read(), compute_all_slices(warehouse))
    assert list_data_files(tmp_path, "2024-01-28") == unaffected_files

    files_after_repair = list_data_files(tmp_path, "*")
    assert slice_load.repair_late_days(warehouse, AS_OF, table).isEmpty()
    assert list_data_files(tmp_path, "*") == files_after_repair
