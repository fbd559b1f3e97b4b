"""Streaming job that maintains per-arm totals for every registered experiment."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.experiments.registry import ExperimentRegistry, runs_on, unit_days
from feedgauge.functions.arithmetic import safe_divide
from feedgauge.period import day_literal
from feedgauge.sources.tables import overwrite_partitions
from feedgauge.sources.warehouse import Warehouse
from feedgauge.streaming.run import StreamSettings, start_incremental_stream
from feedgauge.streaming.update import Update

ARM_TOTALS_SCHEMA = (
    "experiment_id bigint, arm string, users bigint, likes bigint, views bigint, "
    "global_ctr double, mean_ctr double"
)

_ARM_KEY = ("experiment_id", "arm")


def follow_experiments(
    warehouse: Warehouse, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that maintains per-arm totals (``ARM_TOTALS_SCHEMA``).

    Each micro-batch refreshes the experiments that are active on any of its event dates.
    """
    experiments_df = warehouse.table("experiments")

    def write_update(update: Update) -> None:
        updated_days = F.array(*map(day_literal, update.days)).cast("array<date>")
        affected_registry = ExperimentRegistry(
            experiments_df.filter(F.exists(updated_days, runs_on))
        )
        experiment_days = [
            day for day in update.ledger.days() if day in affected_registry.period
        ]
        totals_df = update.totals(
            update.change(affected_registry.arm_sums, _ARM_KEY, across=experiment_days),
            _ARM_KEY,
        )
        arm_metrics_df = totals_df.join(
            affected_registry.experiments, "experiment_id", "semi"
        ).select(
            *_ARM_KEY,
            "users",
            "likes",
            "views",
            safe_divide("likes", "views").alias("global_ctr"),
            safe_divide(F.col("ctr_sum").cast("double"), "viewers").alias("mean_ctr"),
        )
        overwrite_partitions(arm_metrics_df, path, ["experiment_id"], small=True)

    feed_df = warehouse.stream("feed_actions", settings.files_per_batch)
    events_df = feed_df.select("event_date", "exp_group", "user_id", "action")
    return start_incremental_stream(events_df, unit_days, write_update, settings)
