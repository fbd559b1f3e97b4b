"""Orchestrates the daily morning run: the slice load and both reports."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from feedgauge.parallel import run_concurrently
from feedgauge.plans import reports, slice_load
from feedgauge.plans.progress import ProgressTracker
from feedgauge.primitives.reshape import union_by_name, add_placeholder_rows
from feedgauge.sources.slice_table import SliceTable
from feedgauge.sources.tables import read_table
from feedgauge.sources.warehouse import Warehouse

JOBS = ("slices", "feed_report", "app_report")
SLICE_TABLE = "daily_slices"

# Maps each output table to the column that holds the date a row refers to.
OUTPUTS = {
    "slices": "event_date",
    "feed_report": "report_date",
    "app_report": "report_date",
    "feed_series": "event_date",
    "app_series": "event_date",
}

_log = logging.getLogger(__name__)


def run_morning_jobs(
    warehouse: Warehouse,
    as_of: date,
    folder: str,
    slice_table: str = SLICE_TABLE,
    jobs: Sequence[str] = JOBS,
    retries: int = 2,
    retry_seconds: float = 30,
) -> list[str]:
    """Run the ``jobs`` that have not yet completed for ``as_of`` and return their names.

    Jobs are independent and run concurrently, so one failure does not block the others. A job is
    marked complete only after all its outputs are committed, and it overwrites any partial output
    from an earlier attempt, so an interrupted run can be resumed by rerunning it.
    """
    spark = warehouse.spark
    job_fns: dict[str, Callable[[], object]] = {
        "slices": lambda: slice_load.load_day(
            warehouse, as_of, SliceTable(spark, slice_table, f"{folder}/slices")
        ),
        "feed_report": lambda: reports.write_feed_report(warehouse, as_of, folder),
        "app_report": lambda: reports.write_app_report(warehouse, as_of, folder),
    }
    if unknown_jobs := set(jobs) - set(job_fns):
        raise ValueError(
            f"unknown jobs {sorted(unknown_jobs)}; the jobs are {', '.join(JOBS)}"
        )

    progress = ProgressTracker(spark, f"{folder}/_progress/{as_of}")
    completed = progress.finished()
    pending = [job for job in JOBS if job in jobs and job not in completed]

    def run_job(job: str) -> None:
        _run_with_retries(job, job_fns[job], retries, retry_seconds)
        progress.record(job)

    run_concurrently(spark, *(partial(run_job, job) for job in pending))
    return pending


def summarize_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``row_count`` and date range of each output of the morning run."""
    output_dates = [
        read_table(
            spark, f"{folder}/{name}", StructType().add(date_col, DateType())
        ).select(F.lit(name).alias("output_name"), F.col(date_col).alias("day"))
        for name, date_col in OUTPUTS.items()
    ]
    return (
        add_placeholder_rows(union_by_name(*output_dates), output_name=OUTPUTS)
        .groupBy("output_name")
        .agg(
            F.count("day").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def _run_with_retries(
    job: str, job_fn: Callable[[], object], retries: int, delay_seconds: float
) -> None:
    """Retry on Spark and storage errors. Others, such as a schema mismatch, are not transient."""
    for attempt in range(retries + 1):
        try:
            job_fn()
            return
        except (PySparkException, Py4JJavaError, OSError) as error:
            if attempt == retries:
                raise
            _log.warning(
                "%s failed and will be tried again in %s s: %s",
                job,
                delay_seconds,
                error,
            )
            time.sleep(delay_seconds)
