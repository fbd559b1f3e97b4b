"""Tests for the daily reports and the morning jobs that write them."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from feedgauge.operators.action_log import union_action_logs
from feedgauge.plans import morning, reports
from feedgauge.plans.involvement_table import InvolvementTable
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.scratch import unique_name
from tests.compare import assert_same_rows
from tests.small_app import AS_OF, TABLES, YESTERDAY


def test_feed_report_matches_expected_metrics(warehouse_of, tmp_path):
    outputs = reports.write_feed_report(warehouse_of(**TABLES), AS_OF, str(tmp_path))
    (report,) = outputs["feed_report"].collect()
    assert report[:-1] == (YESTERDAY, 3, 2, 4, 50.0, 300.0, 200.0, 400.0, 50.0)
    assert "2024-01-30" in report.summary and "DAU 3 (300.0)" in report.summary
    assert_same_rows(
        outputs["feed_series"].drop("event_date"),
        [
            ("28-01", 1, 0, 1, 0.0, "24.01.24 to 30.01.24"),
            ("29-01", 1, 1, 1, 100.0, "24.01.24 to 30.01.24"),
            ("30-01", 3, 2, 4, 50.0, "24.01.24 to 30.01.24"),
        ],
    )


def test_ratios_are_null_after_an_empty_day(warehouse_of, tmp_path):
    outputs = reports.write_feed_report(
        warehouse_of(**TABLES), date(2024, 1, 29), str(tmp_path)
    )
    report = outputs["feed_report"].first()
    assert report[1:-1] == (1, 0, 1, 0.0, None, None, None, None)
    assert "DAU 1 (n/a)" in report.summary


def test_app_report_matches_expected_metrics(warehouse_of, tmp_path):
    outputs = reports.write_app_report(warehouse_of(**TABLES), AS_OF, str(tmp_path))
    assert outputs["app_report"].first()[:-1] == (
        YESTERDAY,
        4,
        3,
        75.0,
        1.0,
        4,
        2.75,
        25.0,
        50.0,
    )
    row = outputs["app_series"].filter("date_label = '30-01'").first()
    assert (row.dau, row.likes_per_user, row.views_per_user) == (3, 0.67, 1.33)
    assert (row.sessions, row.sessions_per_user) == (6, 1.5)
    assert (row.minutes, row.hours_per_user) == (18.0, 0.08)
    assert (row.messages, row.messages_per_user) == (5, 1.25)


def test_report_writes_are_idempotent_per_date(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(**TABLES)
    for as_of in (AS_OF, YESTERDAY, AS_OF):
        reports.write_feed_report(warehouse, as_of, str(tmp_path))
    report_df = spark.read.parquet(str(tmp_path / "feed_report")).select(
        "report_date", "dau"
    )
    assert_same_rows(report_df, [(date(2024, 1, 29), 1), (YESTERDAY, 3)])


def test_restart_resumes_run_interrupted_mid_job(
    spark, warehouse_of, tmp_path, monkeypatch
):
    warehouse = warehouse_of(**TABLES)
    table = unique_name("slices")
    resumed_dir = str(tmp_path / "stopped")
    baseline_dir = str(tmp_path / "smooth")
    original_store = reports.store_outputs

    def store_partial_and_interrupt(session, folder, column, day, outputs):
        series_name = list(outputs)[-1]
        original_store(
            session,
            folder,
            column,
            day,
            {series_name: lambda: outputs[series_name]().limit(1)},
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(reports, "store_outputs", store_partial_and_interrupt)
        morning.run_morning_jobs(warehouse, AS_OF, resumed_dir, table)

    assert morning.run_morning_jobs(warehouse, AS_OF, resumed_dir, table) == [
        "feed_report",
        "app_report",
    ]
    assert morning.run_morning_jobs(warehouse, AS_OF, resumed_dir, table) == []
    morning.run_morning_jobs(warehouse, AS_OF, baseline_dir, unique_name("slices"))
    for name in morning.OUTPUTS:
        assert_same_rows(
            *(
                spark.read.parquet(f"{path}/{name}")
                for path in (resumed_dir, baseline_dir)
            )
        )


@pytest.mark.parametrize(
    "outcomes, error",
    [
        ([OSError, OSError, None], None),
        ([OSError, OSError, OSError], OSError),
        ([SchemaError], SchemaError),
    ],
)
def test_job_is_attempted_at_most_three_times(
    warehouse_of, tmp_path, monkeypatch, outcomes, error
):
    mock_job = Mock(side_effect=[*outcomes, None])
    monkeypatch.setattr(reports, "write_feed_report", mock_job)

    def run():
        return morning.run_morning_jobs(
            warehouse_of(), AS_OF, str(tmp_path), jobs=["feed_report"], retry_seconds=0
        )

    if error:
        with pytest.raises(error):
            run()
    else:
        run()
    assert mock_job.call_count == len(outcomes)
    assert run() == (["feed_report"] if error else [])


def test_app_report_reads_precomputed_involvement_table(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(**TABLES)
    table = InvolvementTable(spark, str(tmp_path / "involvement"))
    table.merge(union_action_logs(warehouse.feed(), warehouse.messages()))
    outputs = reports.write_app_report(warehouse_of(), AS_OF, str(tmp_path), table)
    assert outputs["app_report"].first()[:6] == (YESTERDAY, 4, 3, 75.0, 1.0, 0)
