"""Incremental updates to a stream's metrics, computed from only the users in one micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.sources import tables
from feedgauge.sources.scratch import materialize
from feedgauge.streaming.ledger import Ledger


@dataclass(frozen=True)
class Update:
    """A batch's partial aggregates (``tallies``), their dates and the ledger that stores them."""

    tallies: DataFrame
    days: list[date]
    ledger: Ledger
    state_folder: str

    def earlier(self, across: Collection[date] | None = None) -> DataFrame:
        """Return previous batches' partial aggregates for the users in this batch.

        Rows are matched on user and date or, if ``across`` is given, on user over those dates.
        """
        if self.ledger.batch_id == 0:
            return tables.create_empty_df(
                self.tallies.sparkSession, self.tallies.schema
            )
        join_keys = ["user_id"] if across is not None else ["user_id", "event_date"]
        return materialize(
            self.ledger.earlier(across or self.days, self.tallies.select(*join_keys))
        )

    def change(
        self,
        summarize: Callable[[DataFrame], DataFrame],
        group_cols: Sequence[str],
        across: Collection[date] | None = None,
    ) -> DataFrame:
        """Compute this batch's delta, per ``group_cols``, for metrics that are additive over users.

        The delta is the summary of the batch's users with this batch minus their summary without.
        A user's metrics depend on a single date, or on all dates in ``across`` if it is given.
        """
        if self.ledger.batch_id == 0:
            return sum_by(summarize(self.tallies), group_cols)
        previous_df = self.earlier(across)
        before_df = summarize(previous_df)
        after_df = summarize(previous_df.unionByName(self.tallies))
        negated_df = before_df.withColumns(
            {name: -F.col(name) for name in before_df.drop(*group_cols).columns}
        )
        return sum_by(after_df.unionByName(negated_df), group_cols)

    def totals(self, delta_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Add a delta to the stream's small table of running totals and return the updated table.

        Batches alternate between two copies, so a replay reads the same totals as the first attempt.
        """
        path = f"{self.state_folder}/totals"
        batch_id = self.ledger.batch_id

        def read_totals(version: int) -> DataFrame:
            return tables.read_table(
                delta_df.sparkSession, f"{path}/copy={version % 2}", delta_df.schema
            )

        totals_df = sum_by(read_totals(batch_id - 1).unionByName(delta_df), group_cols)
        tables.overwrite_partition(totals_df, path, "copy", str(batch_id % 2))
        return read_totals(batch_id)


def sum_by(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Group by ``group_cols`` and sum all other columns."""
    metric_cols = df.drop(*group_cols).columns
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
