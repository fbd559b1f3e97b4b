"""Builds and writes the user attribute history table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgauge.operators.action_log import union_action_logs
from feedgauge.operators.attribute_history import build_attribute_history
from feedgauge.sources.snapshots import SnapshotTable
from feedgauge.sources.warehouse import Warehouse


def store_attribute_history(warehouse: Warehouse, path: str) -> DataFrame:
    """Commit all users' attribute history as a new snapshot of the table at ``path`` and return it.

    A late-arriving row can split, shift or merge any validity period, so every run is a full
    refresh. Readers see the previous snapshot until the new one is committed.
    """
    history = build_attribute_history(
        union_action_logs(warehouse.feed(), warehouse.messages())
    )
    table = SnapshotTable(warehouse.spark, path, history.schema)
    table.commit(history)
    return table.read()
