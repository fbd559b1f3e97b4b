"""Pack documents into fixed-length training windows that all have the same source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each round, a queue is credited its share of one window, emits as many tokens as the credit covers
and carries the deficit into the next round. The token stream is split into windows without padding.

The number of tokens a queue has emitted after r rounds, and hence its deficit, depends only on r.
Each partition can therefore compute its starting deficits without waiting for earlier partitions,
and the result is identical to a single sequential pass over the corpus.

Computing a token's output position requires checking every queue in its scheduler. Large numbers of
sources are therefore grouped into pools, each with its own scheduler, nested as deeply as needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.columns import broadcast_if_small
from feedgauge.llm.encoding import CachingEncoder, encode_documents, read_tokenizer
from feedgauge.llm.ragged import RaggedArray, concat_ranges, split_batches
from feedgauge.sources.scratch import materialize
from feedgauge.stats.ordering import with_banded_positions

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_CREDIT_BITS = 16
_TOKENS_PER_BAND = 1 << 23
_MIN_BAND_BITS = 10
_BATCH_BYTES = 2 << 20
_EPSILON = 1e-9


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin scheduler over queues of ``sizes`` tokens.

    Queues are credited ``quanta`` each round and emit tokens in multiples of ``granule``. Quanta
    are fixed-point values in units of 1/65,536 of a granule, so all arithmetic is exact.
    """

    sizes: np.ndarray
    quanta: np.ndarray
    granule: int

    @classmethod
    def for_shares(
        cls, sizes: np.ndarray, shares: np.ndarray, window: int, granule: int
    ):
        quanta = np.rint(shares * (window << _CREDIT_BITS) / granule).astype(np.int64)
        return cls(sizes, np.maximum(quanta, 1), granule)

    def round_of(self, queue: np.ndarray | int, position: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits its token at ``position``."""
        return ((position // self.granule + 1 << _CREDIT_BITS) - 1) // self.quanta[
            queue
        ]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue has emitted after ``rounds``: its credit minus deficit."""
        size = self.sizes[queue]
        credit = np.minimum(rounds, self.round_of(queue, size) + 1) * self.quanta[queue]
        return np.minimum((credit >> _CREDIT_BITS) * self.granule, size)

    def place(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the position in the merged output of a queue's token at ``position``."""
        rounds = self.round_of(queue, position)
        preceding_counts = (
            self.sent(other, rounds + (other < queue))
            for other in range(len(self.sizes))
        )
        return sum(preceding_counts) + position - self.sent(queue, rounds)

    def runs(self, queue: np.ndarray, position: np.ndarray, length: np.ndarray):
        """Split documents into contiguous runs wherever another queue's tokens are interleaved.

        Return each run's document index, start offset within the document and output position.
        """
        last_position = position + length - 1
        skips_rounds = self.quanta[queue] < 1 << _CREDIT_BITS
        # A queue's turns are numbered by round, or by granule if it skips rounds.
        first_turn, last_turn = (
            np.where(skips_rounds, pos // self.granule, self.round_of(queue, pos))
            for pos in (position, last_position)
        )
        num_turns = last_turn - first_turn + 1
        row = np.repeat(np.arange(len(queue)), num_turns)
        turn = concat_ranges(first_turn, num_turns)
        turn_start = np.where(
            skips_rounds[row], turn * self.granule, self.sent(queue[row], turn)
        )
        start = np.maximum(turn_start - position[row], 0)
        output_pos = self.place(queue[row], position[row] + start)
        is_run_start = (start == 0) | (np.diff(output_pos - start, prepend=0) != 0)
        return row[is_run_start], start[is_run_start], output_pos[is_run_start]


@dataclass(frozen=True)
class SourceMixture:
    """Hierarchical round-robin scheduler over indexed sources.

    ``firsts`` holds the index of each queue's first source. A queue with multiple sources orders
    their tokens using its own nested mixture in ``pools``.
    """

    schedule: DeficitRoundRobin
    firsts: np.ndarray
    pools: dict[int, SourceMixture]

    @classmethod
    def for_shares(
        cls,
        sizes: np.ndarray,
        shares: np.ndarray,
        window: int,
        granule: int,
        queues: int,
    ):
        pool_size = max(-(-len(sizes) // max(queues, 2)), 1)
        first_sources = np.arange(0, len(sizes), pool_size)
        pools = {
            queue: cls.for_shares(
                sizes[members], shares[members], window, granule, queues
            )
            for queue, members in enumerate(
                slice(first, first + pool_size) for first in first_sources
            )
            if len(sizes[members]) > 1
        }
        sizes, shares = (
            np.add.reduceat(values, first_sources) for values in (sizes, shares)
        )
        return cls(
            DeficitRoundRobin.for_shares(sizes, shares, window, granule),
            first_sources,
            pools,
        )

    def runs(self, source: np.ndarray, position: np.ndarray, length: np.ndarray):
        """Like ``DeficitRoundRobin.runs``, with ``position`` relative to each document's source."""
        queue = np.searchsorted(self.firsts, source, "right") - 1
        pool_ids = [
            pool_id for pool_id in np.unique(queue).tolist() if pool_id in self.pools
        ]
        unpooled_rows = np.flatnonzero(~np.isin(queue, pool_ids))
        parts = [(unpooled_rows, np.zeros_like(unpooled_rows), position[unpooled_rows])]
        for pool_id in pool_ids:
            pool_rows = np.flatnonzero(queue == pool_id)
            local_source = source[pool_rows] - self.firsts[pool_id]
            row, start, output_pos = self.pools[pool_id].runs(
                local_source, position[pool_rows], length[pool_rows]
            )
            parts.append((pool_rows[row], start, output_pos))
        row, start, output_pos = map(np.concatenate, zip(*parts))
        order = np.argsort(row, kind="stable")
        row = row[order]
        start = start[order]
        output_pos = output_pos[order]
        run_lengths = np.diff(
            (np.cumsum(length) - length)[row] + start, append=length.sum()
        )
        run, offset_in_run, output_pos = self.schedule.runs(
            queue[row], output_pos, run_lengths
        )
        return row[run], start[run] + offset_in_run, output_pos


def pack_documents(
    documents: DataFrame,
    window: int = 1024,
    targets: Mapping[str, float] | None = None,
    tokenizer: str | None = None,
    eos_token_id: int = 0,
    granule: int = 1,
    queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` and split them into pieces of packed sequences.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``offset`` within ``sequence_id``, and its token ``ids`` as little-endian
    32-bit integers. Every sequence except the last has exactly ``window`` tokens.

    ``targets`` maps sources to their share of each window. All other sources, including null, split
    the remaining share in proportion to their token counts. When a queue is exhausted, the others
    continue proportionally, so no tokens are dropped. Queues emit multiples of ``granule`` tokens:
    larger values give longer pieces, and a share smaller than one granule is only met across
    several windows. ``seed`` controls the document order within each queue. Each source has its own
    queue; if there are more than ``queues``, they are grouped into pools.

    A null or empty text yields only ``eos_token_id``. Every row is packed, including rows with a
    null or duplicate id.
    """
    if min(window, granule) < 1:
        raise ValueError("window and granule must be positive")
    if targets and (min(targets.values()) <= 0 or sum(targets.values()) > 1 + _EPSILON):
        raise ValueError("target shares must be positive and add up to at most 1")
    tokenizer_definition = read_tokenizer(tokenizer)
    id_type = CachingEncoder(tokenizer_definition).id_type
    input_df = documents.select("doc_id", F.col("source").cast("string"), "text")
    encoded_df = materialize(encode_documents(input_df, tokenizer_definition))
    encoded_df = encoded_df.withColumn("weight", F.col("n_tokens") + 1)

    source_sizes = _compute_source_sizes(encoded_df, targets or {})
    mixture = _build_mixture(source_sizes, targets or {}, window, granule, queues)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            values = (
                RaggedArray.of_bytes(batch["ids"]).values.view(id_type).astype("<u4")
            )
            ids = RaggedArray.of_lengths(values, batch["n_tokens"].to_numpy()).padded(
                1, eos_token_id
            )
            yield _split_at_window_boundaries(batch, ids, mixture, window)

    queued_df = _assign_queue_offsets(encoded_df, source_sizes, seed)
    return queued_df.mapInArrow(
        split_into_pieces, f"{input_df.drop('text').schema.toDDL()}, {_PIECE_SCHEMA}"
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(sorted_pieces.ids, F.lit(b""), lambda acc, x: F.concat(acc, x))
    return pieces_df.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces.offset.alias("offsets")
    )


def _compute_source_sizes(
    encoded_df: DataFrame, targets: Mapping[str, float]
) -> pa.Table:
    """Return total ``tokens`` and a ``queue`` index per ``source``, with targeted sources last."""
    has_target = F.coalesce(F.col("source").isin(list(targets)), F.lit(False))
    source_sizes_df = encoded_df.groupBy("source").agg(F.sum("weight").alias("tokens"))
    table = source_sizes_df.withColumn("has_target", has_target).toArrow()
    sort_keys = [("has_target", "ascending"), ("source", "ascending")]
    table = table.sort_by(sort_keys, null_placement="at_start")
    return table.append_column("queue", pa.array(np.arange(len(table))))


def _build_mixture(
    source_sizes: pa.Table,
    targets: Mapping[str, float],
    window: int,
    granule: int,
    queues: int,
) -> SourceMixture:
    """Build a mixture with one queue per targeted source and a size-weighted pool for the rest."""
    targeted_sources = source_sizes.filter(source_sizes["has_target"])[
        "source"
    ].to_pylist()
    untargeted_sizes, targeted_sizes = np.split(
        source_sizes["tokens"].to_numpy(), [len(source_sizes) - len(targeted_sources)]
    )
    remaining_share = 1 - sum(targets.values())
    # If no share remains, the other sources fill whole windows once the targeted ones are exhausted.
    shares = (
        untargeted_sizes
        / max(untargeted_sizes.sum(), 1)
        * (remaining_share if targeted_sources and remaining_share > _EPSILON else 1)
    )
    pool = SourceMixture.for_shares(untargeted_sizes, shares, window, granule, queues)
    if not targeted_sources:
        return pool
    shares = np.array([remaining_share, *(targets[name] for name in targeted_sources)])
    schedule = DeficitRoundRobin.for_shares(
        np.append(untargeted_sizes.sum(), targeted_sizes), shares, window, granule
    )
    return SourceMixture(
        schedule,
        np.append(0, np.arange(len(untargeted_sizes), len(source_sizes))),
        {0: pool},
    )


def _assign_queue_offsets(
    encoded_df: DataFrame, source_sizes: pa.Table, seed: int
) -> DataFrame:
    """Assign each document its ``queue`` and its ``start`` offset within that queue.

    The cumulative sum is computed in bands so that each queue is spread across many tasks.
    """
    max_queue_tokens = int(source_sizes["tokens"].to_numpy().max(initial=0))
    band_bits = max(_MIN_BAND_BITS, (max_queue_tokens // _TOKENS_PER_BAND).bit_length())
    queue_lookup_df = encoded_df.sparkSession.createDataFrame(
        source_sizes.select(["source", "queue"])
    )
    queue_lookup_df = broadcast_if_small(
        queue_lookup_df.withColumnRenamed("source", "name")
    )
    queued_df = encoded_df.join(
        queue_lookup_df, F.col("source").eqNullSafe(F.col("name"))
    )
    hashed_df = queued_df.drop("name").withColumn(
        "value", F.xxhash64(F.lit(seed), "doc_id", "ids")
    )
    offsets_df = with_banded_positions(
        hashed_df, ["queue"], F.shiftright("value", 64 - band_bits)
    )
    return offsets_df.select("doc_id", "source", "n_tokens", "ids", "queue", "start")


def _split_at_window_boundaries(
    batch: pa.RecordBatch, ids: RaggedArray, mixture: SourceMixture, window: int
) -> pa.RecordBatch:
    """Split documents into scheduled runs, then split those runs at window boundaries."""
    queue = batch["queue"].to_numpy()
    position = batch["start"].to_numpy()
    row, start, output_pos = mixture.runs(queue, position, ids.lengths)
    length = np.diff(ids.offsets[row] + start, append=len(ids.values))
    num_windows = (output_pos + length - 1) // window - output_pos // window + 1
    sequence_id = concat_ranges(output_pos // window, num_windows)
    row, start, output_pos = (
        np.repeat(column, num_windows) for column in (row, start, output_pos)
    )
    offset_in_run = np.maximum(sequence_id * window - output_pos, 0)
    pieces = RaggedArray(
        ids.values, np.append(ids.offsets[row] + start + offset_in_run, len(ids.values))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            "source": batch["source"].take(row),
            "start": start + offset_in_run,
            "length": pieces.lengths,
            "doc_tokens": ids.lengths[row],
            "sequence_id": sequence_id,
            "offset": (output_pos + offset_in_run) % window,
            "ids": pieces.to_binary(),
        }
    )
