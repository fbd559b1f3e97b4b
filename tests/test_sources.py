"""Tests for table readers, parameterized SQL, text export ingestion and persisted state."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedgauge import CatalogWarehouse, ParquetWarehouse, Period
from feedgauge.operators.involvement import compute_user_involvement
from feedgauge.plans.export_load import load_export
from feedgauge.plans.involvement_table import InvolvementTable
from feedgauge.sources.exports import MESSAGE_EXPORT
from feedgauge.sources.schemas import SchemaError
from feedgauge.sources.scratch import get_scratch_root, unique_name
from feedgauge.sources.sql import MissingParameterError, run_sql
from feedgauge.sources.warehouse import UnknownTableError
from feedgauge.streaming.daily import follow_feed_kpis
from feedgauge.streaming.run import StreamSettings
from tests.compare import assert_same_rows
from tests.rows import feed_row, make_df, simulate_uncommitted_write
from tests.small_app import FEED, YESTERDAY


def test_schema_error_lists_all_missing_and_mistyped_columns(
    spark, warehouse_of, tmp_path
):
    feed_df = warehouse_of(feed_actions=FEED).feed()
    invalid_df = feed_df.drop("os").withColumn("user_id", F.col("user_id").cast("int"))
    invalid_df.write.parquet(str(tmp_path / "feed_actions.parquet"))
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    for read_table in (warehouse.table, warehouse.stream):
        with pytest.raises(
            SchemaError, match="user_id is int, not bigint; column os is missing"
        ):
            read_table("feed_actions")


def test_period_filter_prunes_date_partitions(spark, warehouse_of, tmp_path):
    log_path = tmp_path / "feed_actions.parquet"
    warehouse_of(feed_actions=FEED).feed().write.partitionBy("event_date").parquet(
        str(log_path)
    )
    # Add a deliberately corrupt file to a partition that must be pruned.
    (log_path / "event_date=2024-01-29" / "part-99999.parquet").write_text(
        "not Parquet"
    )
    yesterday_df = ParquetWarehouse(spark, str(tmp_path)).feed(
        Period(YESTERDAY, YESTERDAY)
    )
    assert len(yesterday_df.collect()) == 6


def test_catalog_warehouse_supports_batch_and_streaming_reads(
    spark, warehouse_of, tmp_path
):
    feed_df = warehouse_of(feed_actions=FEED).feed()
    database = unique_name("app")
    spark.sql(f"CREATE DATABASE {database}")
    feed_df.drop("event_date").write.saveAsTable(f"{database}.feed_actions")
    warehouse = CatalogWarehouse(spark, database)
    output_path = str(tmp_path / "kpis")
    assert_same_rows(warehouse.feed(), feed_df)

    follow_feed_kpis(
        warehouse, output_path, StreamSettings(str(tmp_path / "state"))
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(output_path).select("dau"), [(1,), (1,), (3,)])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "country", ["x' OR '1'='1", "\\' OR true --", ":log", "${env:HOME}", "a\nb"]
)
def test_sql_parameters_are_bound_as_literals(warehouse_of, country):
    warehouse = warehouse_of(
        feed_actions=[*FEED, feed_row(9, "2024-01-01", country=country)]
    )
    statement = "SELECT user_id FROM IDENTIFIER(:log) WHERE country = :country"
    result_df = run_sql(
        warehouse, statement, {"log": "feed_actions"}, {"country": country}
    )
    assert_same_rows(result_df, [(9,)])


def test_invalid_sql_raises_without_leaking_temp_views(spark, warehouse_of):
    warehouse = warehouse_of()
    statement = "SELECT * FROM IDENTIFIER(:log) WHERE age = :age"
    with pytest.raises(MissingParameterError, match=":age"):
        run_sql(warehouse, statement, {"log": "feed_actions"})
    with pytest.raises(UnknownTableError, match="feed_actions WHERE"):
        run_sql(
            warehouse, statement, {"log": "feed_actions WHERE false --"}, {"age": 1}
        )
    with pytest.raises(UnknownTableError, match="nowhere"):
        run_sql(warehouse, "SELECT * FROM nowhere")
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]


def test_export_load_is_idempotent(spark, tmp_path):
    valid_line = "7\t\\N\t2023-04-01 08:30:00\t1\t20\tiOS "
    # The last two lines are deliberately malformed.
    lines = [
        valid_line,
        valid_line,
        valid_line.replace("04-01", "04-02"),
        valid_line.replace("04-01", "04-31"),
        None,
    ]
    lines_df = make_df(spark, "line_id long, line string", enumerate(lines))
    output_paths = str(tmp_path / "message_actions.parquet"), str(
        tmp_path / "quarantine"
    )

    load_export(lines_df.filter("line_id IN (0, 3)"), MESSAGE_EXPORT, *output_paths)
    for _ in range(2):
        stored_df = load_export(lines_df, MESSAGE_EXPORT, *output_paths)

    parsed_rows = [
        (7, None, datetime(2023, 4, day, 8, 30), 1, 20, "iOS ", None)
        for day in (1, 1, 2)
    ]
    rejected_rows = [(None,) * 6 + (reason,) for reason in ("time", "fields")]
    assert_same_rows(
        stored_df,
        [(line_id, *row) for line_id, row in enumerate(parsed_rows + rejected_rows)],
    )
    assert_same_rows(
        spark.read.parquet(output_paths[1]),
        [(3, lines[3], "time"), (4, None, "fields")],
    )
    daily_counts_df = (
        ParquetWarehouse(spark, str(tmp_path)).messages().groupBy("event_date").count()
    )
    assert_same_rows(daily_counts_df, [(date(2023, 4, 1), 2), (date(2023, 4, 2), 1)])


def test_export_load_stores_lines_once_after_uncommitted_write(spark, tmp_path):
    # The second line is deliberately malformed.
    lines = ["7\t8\t2023-04-01 08:30:00\t1\t20\tiOS", "7\t8"]
    lines_df = make_df(spark, "line_id long, line string", enumerate(lines))
    dir_names = ("log", "rejects")
    load_export(
        lines_df,
        MESSAGE_EXPORT,
        *(str(tmp_path / "finished" / name) for name in dir_names),
    )
    for name in dir_names:
        simulate_uncommitted_write(tmp_path / "finished" / name, tmp_path / name)
    stored_df = load_export(
        lines_df, MESSAGE_EXPORT, *(str(tmp_path / name) for name in dir_names)
    )
    assert_same_rows(
        stored_df.select("line_id", "reject_reason"), [(0, None), (1, "fields")]
    )


def test_involvement_merge_matches_full_recompute_and_is_idempotent(
    spark, warehouse_of, tmp_path
):
    new_rows = [
        feed_row(1, "2024-01-30 00:06:00"),
        feed_row(2, "2024-01-29"),
        feed_row(4, "2024-01-20"),
        feed_row(9, "2024-01-01"),
    ]
    table = InvolvementTable(spark, str(tmp_path))
    batch_df = warehouse_of(feed_actions=new_rows).feed()
    table.merge(warehouse_of(feed_actions=FEED).feed())
    expected_df = compute_user_involvement(
        warehouse_of(feed_actions=FEED + new_rows).feed()
    ).drop("superactive")

    changes_df = table.merge(batch_df).select("user_id", "change_type")
    assert dict(changes_df.collect()) == {
        1: "unchanged",
        2: "updated",
        4: "updated",
        9: "inserted",
    }
    assert_same_rows(table.read(), expected_df)

    assert {row.change_type for row in table.merge(batch_df).collect()} == {"unchanged"}
    assert_same_rows(table.read(), expected_df)


def test_failed_involvement_merge_preserves_existing_data(
    spark, warehouse_of, tmp_path
):
    table = InvolvementTable(spark, str(tmp_path))
    feed_df = warehouse_of(feed_actions=FEED).feed()
    table.merge(feed_df.filter("user_id = 1"))
    rows_before = table.read().collect()

    with pytest.raises(Exception, match="executor lost"):
        table.merge(feed_df.filter(F.raise_error("executor lost").isNull()))
    assert_same_rows(table.read(), rows_before)
    assert table.merge(feed_df).count() == 3
