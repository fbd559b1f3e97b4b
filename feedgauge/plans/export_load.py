"""Ingests a text export into a typed log and quarantines invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.parallel import run_concurrently
from feedgauge.primitives.reshape import union_by_name
from feedgauge.sources.exports import ExportFormat, parse_export
from feedgauge.sources.schemas import EXPORT, check_schema
from feedgauge.sources.scratch import materialize
from feedgauge.sources.tables import append_rows, read_table


def load_export(
    lines: DataFrame,
    export_format: ExportFormat,
    log_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Append valid lines to the date-partitioned log and quarantine the rest with a reject reason.

    Log rows get the load timestamp as ``loaded_at`` so downstream jobs can read the log. The load
    is idempotent: lines whose ``line_id`` already exists in either table are skipped, so a rerun
    appends only what an interrupted load missed. IDs must therefore be unique across exports that
    share a target. Returns the ``line_id``, typed fields (null if rejected) and ``reject_reason``
    of every stored line.
    """
    spark = lines.sparkSession
    check_schema("export", lines.schema, EXPORT)
    parsed = parse_export(lines, export_format)
    is_valid = F.col("reject_reason").isNull()
    metadata_cols = {
        "loaded_at": F.localtimestamp(),
        "event_date": F.col("time").cast("date"),
    }

    def select_valid(df: DataFrame) -> DataFrame:
        return (
            df.filter(is_valid)
            .select("line_id", *export_format.columns)
            .withColumns(metadata_cols)
        )

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter(~is_valid).select("line_id", "line", "reject_reason")

    def read_stored_lines() -> DataFrame:
        return union_by_name(
            read_table(spark, log_folder, select_valid(parsed).schema),
            read_table(spark, quarantine_folder, select_rejected(parsed).schema),
        )

    min_id, max_id = (
        lines.agg(agg_fn("line_id")).scalar() for agg_fn in (F.min, F.max)
    )
    existing_ids = (
        read_stored_lines()
        .select("line_id")
        .filter(F.col("line_id").between(min_id, max_id))
    )
    staged = parsed.withColumn("line", F.when(~is_valid, F.col("line")))
    new_rows = materialize(staged.join(existing_ids, "line_id", "anti"))
    run_concurrently(
        spark,
        lambda: append_rows(select_valid(new_rows), log_folder),
        lambda: append_rows(select_rejected(new_rows), quarantine_folder, by=()),
    )
    return read_stored_lines().select(
        "line_id", *export_format.columns, "reject_reason"
    )
