"""Tracks the completed steps of a run so that a restart can skip them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from feedgauge.sources import files

_CLOSED = "closed"


class ProgressTracker:
    """Tracks each step with an empty marker file, written only after its output is committed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def unfinished(cls, spark: SparkSession, folder: str) -> ProgressTracker:
        """Return the tracker for the latest run in ``folder``, or a new one if that run is closed."""
        run_number = max(len(files.list_names(spark, folder)), 1)
        latest = cls(spark, f"{folder}/run-{run_number}")
        return (
            cls(spark, f"{folder}/run-{run_number + 1}")
            if _CLOSED in latest.finished()
            else latest
        )

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return set(files.list_names(self.spark, self.folder))

    def record(self, *steps: str) -> None:
        """Mark the given steps as complete."""
        for step in steps:
            files.touch(self.spark, f"{self.folder}/{step}")

    def close(self) -> None:
        """Mark the whole run as complete."""
        self.record(_CLOSED)
