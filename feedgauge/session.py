"""Recommended Spark configuration for the library's jobs. Any other session also works."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints of intermediate DataFrames once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Aggregated sketches and sets are small; the default of 128 groups forces a sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Reports share many plan fragments, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "feedgauge") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF``. The deployment sets master, memory and shared paths."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
