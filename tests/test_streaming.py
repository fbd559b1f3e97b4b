"""Streams give the batch result whatever the order of arrival, batch size and restarts."""

from __future__ import annotations

import os
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedgauge import ParquetWarehouse, Period, parallel
from feedgauge.operators import sessions
from feedgauge.queries import streams_sql
from feedgauge.sources.scratch import unique_name
from feedgauge.sources.slice_table import SliceTable
from feedgauge.streaming import daily, dedup, experiments, ledger, run
from feedgauge.streaming.run import StreamSettings
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, query_duckdb
from tests.rows import (
    feed_row,
    make_df,
    simulate_uncommitted_write,
    message_row,
    write_rows,
)


def follow_slices(warehouse, path, settings):
    table = SliceTable(warehouse.spark, unique_name("slices"), path)
    return daily.start_slices_stream(warehouse, table, settings)


EVENTS_WITHOUT_ARRIVAL = (
    f"SELECT * EXCLUDE (loaded_at) FROM ({streams_sql.DISTINCT_EVENTS})"
)

STREAMS = [
    (daily.follow_feed_kpis, streams_sql.DAILY_FEED_KPIS),
    (daily.follow_service_mix, streams_sql.DAILY_SERVICE_MIX),
    (daily.follow_user_sessions, streams_sql.USER_DAY_SESSIONS),
    (follow_slices, streams_sql.ALL_SLICES),
    (experiments.follow_experiments, streams_sql.ARM_TOTALS),
    (dedup.follow_distinct_events, EVENTS_WITHOUT_ARRIVAL),
]


@pytest.fixture(autouse=True)
def several_writers(spark):
    """Keeps Spark from handing all of a batch's small files to one task."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    yield
    spark.conf.unset(setting)


class StreamHarness:
    """A warehouse into which files are delivered, and one stream that follows it."""

    def __init__(self, spark, folder: Path, follow) -> None:
        self.spark = spark
        self.folder = folder
        self.follow = follow

    def deliver(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            file = self.folder / f"{name}.parquet" / f"{unique_name('part')}.parquet"
            write_rows(file, name, rows)

    def catch_up(self, **options):
        settings = StreamSettings(str(self.folder / "state"), **options)
        output = str(self.folder / "output")
        warehouse = ParquetWarehouse(self.spark, str(self.folder))
        self.follow(warehouse, output, settings).awaitTermination()
        return self.spark.read.parquet(output)


@pytest.mark.parametrize(
    "follow, statement", STREAMS, ids=[job.__name__ for job, _ in STREAMS]
)
def test_shuffled_batches_and_a_crash_give_the_batch_result(
    spark, tmp_path, monkeypatch, awkward_folder, follow, statement
):
    tables = generate_edge_case_tables()
    inbox = StreamHarness(spark, tmp_path, follow)
    start = run.start

    def deliver(part: int) -> None:
        inbox.deliver(
            **{log: tables[log][part::3] for log in ("feed_actions", "message_actions")}
        )

    def start_and_crash_before_the_commit(events, on_batch, settings):
        def store_then_crash(batch, batch_id):
            on_batch(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped")

        return start(events, store_then_crash, settings)

    inbox.deliver(experiments=tables["experiments"])
    deliver(0)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(run, "start", start_and_crash_before_the_commit)
        patch.setattr(dedup, "start", start_and_crash_before_the_commit)
        inbox.catch_up(files_per_batch=1)
    deliver(2)

    expected = query_duckdb(awkward_folder, statement)
    assert_same_rows(inbox.catch_up().select(*expected.columns), expected.fetchall())


@pytest.mark.parametrize("batches", [0, 1, 15, 16, 17, 255, 256, 4_095, 5_000])
def test_few_bundles_hold_every_batch_once(batches):
    bundles = ledger.get_compacted_batch_ranges(batches)
    held = sorted(batch for ids in bundles.values() for batch in ids)
    assert held == list(range(batches)) and len(bundles) <= 45


def test_bundling_and_replays_keep_every_tally_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "BUNDLE", 2)
    tallies = [(date(2024, 1, 1 + batch_id % 3), batch_id) for batch_id in range(7)]
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6]:
        batch = make_df(spark, "event_date date, user_id long", [tallies[batch_id]])
        book = ledger.Ledger(spark, str(tmp_path), batch.schema, batch_id)
        book.record(batch)
        assert_same_rows(book.read(book.days()), tallies[: batch_id + 1])
    slots = {folder.name for folder in tmp_path.glob("event_date=*/bundle=*")}
    assert slots == {"bundle=1x0", "bundle=2x0", "bundle=4x0"}


def test_a_late_row_reads_and_rewrites_nothing_of_other_users(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "BUNDLE", 3)
    inbox = StreamHarness(spark, tmp_path, daily.follow_feed_kpis)
    looked_up = []
    days = ("2024-01-01", "2024-01-02")
    earlier = ledger.Ledger.earlier
    inbox.deliver(
        feed_actions=[feed_row(user, day) for user in range(50) for day in days]
    )
    inbox.catch_up()
    state = set(tmp_path.glob("state/ledger/*/*/*.parquet"))
    other_day = set(tmp_path.glob("output/event_date=2024-01-02/*"))

    def watched(*arguments):
        rows = earlier(*arguments)
        looked_up.extend(row.user_id for row in rows.collect())
        return rows

    monkeypatch.setattr(ledger.Ledger, "earlier", watched)
    inbox.deliver(feed_actions=[feed_row(7, days[0], "like")])
    assert_same_rows(inbox.catch_up().select("dau", "likes"), [(50, 1), (50, 0)])
    assert looked_up == [7] and state < set(tmp_path.glob("state/ledger/*/*/*.parquet"))

    # This batch bundles the ledger, and still leaves the other day's result alone.
    inbox.deliver(feed_actions=[feed_row(99, days[0])])
    assert_same_rows(inbox.catch_up().select("dau", "likes"), [(51, 1), (50, 0)])
    assert (
        looked_up == [7]
        and set(tmp_path.glob("output/event_date=2024-01-02/*")) == other_day
    )


def test_events_that_a_killed_append_left_behind_are_stored_once(
    spark, warehouse_of, tmp_path
):
    feed = warehouse_of(
        feed_actions=[feed_row(user, "2024-01-01") for user in range(5)]
    ).feed()
    dedup.append_new_events(feed, str(tmp_path / "finished"))
    simulate_uncommitted_write(tmp_path / "finished", tmp_path / "log")
    dedup.append_new_events(feed, str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == 5


def test_a_late_action_joins_two_sessions_and_leaves_other_days_alone(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, daily.follow_user_sessions)
    views = [
        feed_row(1, "2024-01-01 10:00:00"),
        feed_row(1, "2024-01-01 10:30:00"),
        feed_row(1, "2024-01-09"),
    ]
    inbox.deliver(feed_actions=views, message_actions=[])
    figures = ("actions", "sessions", "active_seconds")
    assert_same_rows(inbox.catch_up().select(*figures), [(2, 2, 0), (1, 1, 0)])
    other_day = set(tmp_path.glob("output/event_date=2024-01-09/*"))

    inbox.deliver(message_actions=[message_row(1, 2, "2024-01-01 10:15:00")])
    assert_same_rows(inbox.catch_up().select(*figures), [(3, 1, 1_800), (1, 1, 0)])
    assert set(tmp_path.glob("output/event_date=2024-01-09/*")) == other_day


def test_a_growing_day_is_split_and_a_late_row_replaces_one_small_part(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, daily.follow_user_sessions)
    expected = {}
    inbox.deliver(message_actions=[])

    def parts_after(users: range, time: str, figures: tuple[int, int]) -> set[Path]:
        inbox.deliver(
            feed_actions=[feed_row(user, f"2024-01-01 {time}") for user in users]
        )
        expected.update({user: (user, *figures) for user in users})
        stored = inbox.catch_up(users_per_part=100).select(
            "user_id", "actions", "active_seconds"
        )
        assert_same_rows(stored, list(expected.values()))
        return set(tmp_path.glob("output/*/*/part-*.parquet"))

    assert len(parts_after(range(100), "10:00:00", (1, 0))) == 1
    split = parts_after(range(100, 700), "10:00:00", (1, 0))
    (replaced,) = parts_after(range(7, 8), "10:01:00", (2, 60)) - split
    assert len(split) == 8

    # A stop between removing a part and moving its successor in.
    replaced.unlink()
    assert len(parts_after(range(7, 8), "10:02:00", (3, 120))) == 8


def test_no_task_holds_many_tallies_of_a_large_batch_or_a_split_day(
    spark, tmp_path, monkeypatch
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 200)
    inbox = StreamHarness(spark, tmp_path, daily.follow_user_sessions)
    fullest = []
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    record = ledger.Ledger.record
    merge = sessions.merge_slot_tallies

    def measured(tallies):
        tasks = tallies.groupBy(F.spark_partition_id()).count()
        fullest.append(max(task["count"] for task in tasks.collect()))
        return tallies

    monkeypatch.setattr(
        ledger.Ledger, "record", lambda book, rows: record(book, measured(rows))
    )
    monkeypatch.setattr(
        sessions, "merge_slot_tallies", lambda rows: measured(merge(rows))
    )
    views = [
        feed_row(user, f"2024-01-01 {hour:02}:00")
        for user in range(400)
        for hour in range(12)
    ]
    inbox.deliver(feed_actions=views, message_actions=[])
    inbox.catch_up(users_per_part=400)

    # One more user splits the day, so a batch of one row merges all of its tallies again.
    inbox.deliver(feed_actions=[feed_row(400, "2024-01-01")])
    stored = inbox.catch_up(users_per_part=400).select("user_id", "sessions")
    assert_same_rows(stored, [*((user, 12) for user in range(400)), (400, 1)])
    assert len(fullest) == 4 and max(fullest) <= 400
    assert spark.conf.get("spark.sql.shuffle.partitions") == configured


def test_a_file_that_was_written_long_ago_still_counts(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, daily.follow_feed_kpis)
    inbox.deliver(feed_actions=[feed_row(1, "2024-01-01")])
    inbox.catch_up()
    delayed = tmp_path / "feed_actions.parquet" / "delayed.parquet"
    write_rows(delayed, "feed_actions", [feed_row(2, "2024-01-01")])
    os.utime(delayed, (1e9, 1e9))
    assert inbox.catch_up().first().dau == 2


def test_sending_events_twice_adds_nothing(spark, tmp_path):
    inbox = StreamHarness(spark, tmp_path, dedup.follow_distinct_events)
    events = [
        feed_row(1, "2024-01-01", None, os=None),
        feed_row(1, "2024-01-01", "", os=None),
    ]
    for _ in range(2):
        inbox.deliver(feed_actions=events * 2)
        assert inbox.catch_up().count() == 2


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_copies_are_found_on_busy_and_quiet_days(
    spark, awkward_folder, tmp_path, broadcast_rows
):
    feed = ParquetWarehouse(spark, awkward_folder).feed(
        Period.starting(date(2023, 4, 1), days=6)
    )
    dedup.append_new_events(feed.filter("post_id < 5 OR os IS NULL"), str(tmp_path))
    dedup.append_new_events(feed, str(tmp_path), broadcast_rows)
    stored = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        stored.select(*dedup.EVENT_KEY), feed.select(*dedup.EVENT_KEY).distinct()
    )


def test_an_append_shuffles_its_events_once(
    spark, warehouse_of, tmp_path, monkeypatch, capsys
):
    feed = warehouse_of(
        feed_actions=[feed_row(user, "2024-01-01") for user in range(6)] * 2
    ).feed()
    write = type(feed).write.fget

    def explained(rows):
        rows.explain()
        return write(rows)

    monkeypatch.setattr(type(feed), "write", property(explained))
    for users in (3, 6):
        dedup.append_new_events(
            feed.filter(f"user_id < {users}"), str(tmp_path), broadcast_rows=0
        )
        assert len(re.findall(r"\bExchange\b", capsys.readouterr().out)) == 1
        assert spark.read.parquet(str(tmp_path)).count() == users


def test_a_large_day_of_one_user_is_stored_by_many_tasks(
    warehouse_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 240)
    views = [
        feed_row(1, f"2024-01-01 {minute // 60:02}:{minute % 60:02}")
        for minute in range(1_440)
    ]
    feed = warehouse_of(feed_actions=[*views, feed_row(2, "2024-01-02")] * 2).feed()
    dedup.append_new_events(feed.limit(0), str(tmp_path))
    dedup.append_new_events(feed, str(tmp_path))

    def file_sizes(day: str) -> list[int]:
        return [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"*={day}/*.parquet")
        ]

    assert (
        sum(file_sizes("2024-01-01")) == 1_440 and max(file_sizes("2024-01-01")) <= 240
    )
    assert file_sizes("2024-01-02") == [1]


def test_a_log_stored_by_date_can_be_followed(spark, tmp_path):
    for day in ("2024-01-01", "2024-01-02"):
        file = tmp_path / "feed_actions.parquet" / f"event_date={day}" / "part.parquet"
        write_rows(file, "feed_actions", [feed_row(1, day), feed_row(2, day, "like")])
    stored = StreamHarness(spark, tmp_path, daily.follow_feed_kpis).catch_up()
    assert_same_rows(stored.select("dau", "ctr"), [(2, 100.0)] * 2)
