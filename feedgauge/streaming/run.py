"""Start streaming queries whose micro-batches update stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgauge.parallel import shuffles_sized_for
from feedgauge.sources.tables import collect_event_dates
from feedgauge.streaming.ledger import Ledger
from feedgauge.streaming.update import Update

Publisher = Callable[[Update], None]

# With fewer users, a bucket could be empty by chance, and its stale file would not be overwritten.
_MIN_USERS_PER_PARTITION = 100


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    ``state_folder`` holds the checkpoint and the ledger, and must be on shared storage. Without a
    trigger ``interval`` such as ``"5 minutes"``, the query stops once it has caught up.
    ``users_per_part`` is the approximate maximum number of rows per file in a user-level table,
    which bounds how much a late row rewrites. It must not change across restarts.
    """

    state_folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    users_per_part: int = 250_000

    def __post_init__(self) -> None:
        if self.users_per_part < _MIN_USERS_PER_PARTITION:
            raise ValueError(
                f"users_per_part must be at least {_MIN_USERS_PER_PARTITION}"
            )


def start(
    events: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``on_batch`` for each micro-batch. An unfinished batch is replayed on restart."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return (
        events.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{settings.state_folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_incremental_stream(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    publish: Publisher,
    settings: StreamSettings,
) -> StreamingQuery:
    """Aggregate each micro-batch into the ledger, then call ``publish`` to store the changes.

    Both steps are idempotent, so restarts neither lose nor duplicate rows.
    A batch may be a few late rows or a full backfill, so shuffles are sized by its row count.
    """
    ledger_path = f"{settings.state_folder}/ledger"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with shuffles_sized_for(batch_df.sparkSession, batch_df.count()):
            aggregates_df = aggregate(batch_df).persist()
            try:
                ledger = Ledger(
                    batch_df.sparkSession, ledger_path, aggregates_df.schema, batch_id
                )
                ledger.record(aggregates_df)
                publish(
                    Update(
                        aggregates_df,
                        collect_event_dates(aggregates_df),
                        ledger,
                        settings.state_folder,
                    )
                )
            finally:
                aggregates_df.unpersist()

    return start(events, process_batch, settings)
