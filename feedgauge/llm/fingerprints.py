"""Document fingerprinting by content-defined chunking.

A rolling gear hash of the last 32 bytes determines chunk boundaries, so an insertion changes only
nearby chunks. Chunking is normalized as in FastCDC (Xia et al., 2016), with a strict threshold
before the target size and a loose one after it. A fingerprint is the set of chunk digests, each
with its length. Containment is measured by the bytes in the chunks that two fingerprints share.

All expressions are row-level, so they need no shuffle and are unaffected by duplicate rows, ids or
other columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    slice_rows_by_bytes,
    hash_spans,
)

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)
_GEAR_WINDOW_BYTES = 32
_LENGTH_BITS = 16


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. ``normalisation`` is the number of hash bits by which the boundary
    condition is tightened before ``target`` and relaxed from ``target`` onward."""

    shortest: int = 32
    target: int = 64
    longest: int = 256
    normalisation: int = 2

    def __post_init__(self) -> None:
        if (
            not _GEAR_WINDOW_BYTES
            <= self.shortest
            <= self.target
            <= self.longest
            < 1 << _LENGTH_BITS
        ):
            raise ValueError(
                "chunk sizes must ascend from at least 32 to at most 65,535 bytes"
            )

    def cuts(self, texts: RaggedArray) -> np.ndarray:
        """Return the chunk boundaries as offsets into ``texts.values``: 0, then each chunk's end."""
        gear_hashes = _GEAR_TABLE.take(texts.values)
        for step in (1, 2, 4, 8, 16):
            gear_hashes[step:] += gear_hashes[:-step] << step
        threshold_bits = _GEAR_WINDOW_BYTES - (self.target.bit_length() - 1)
        strict_matches = (
            gear_hashes < 1 << threshold_bits - self.normalisation
        ).tobytes()
        loose_matches = (
            gear_hashes < 1 << threshold_bits + self.normalisation
        ).tobytes()
        min_offset = self.shortest - 1
        target_offset = self.target - 1
        max_size = self.longest
        boundaries = [0]
        for pos, end in pairwise(texts.offsets.tolist()):
            while pos < end:
                pos = min(
                    end,
                    strict_matches.find(1, pos + min_offset, pos + target_offset) + 1
                    or loose_matches.find(1, pos + target_offset, pos + max_size) + 1
                    or pos + max_size,
                )
                boundaries.append(pos)
        return np.array(boundaries)


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's distinct chunks as sorted longs: digest in the high 48 bits, length in the low 16.

    Equal texts have equal fingerprints. A null or empty text has no chunks.
    """

    def fingerprint_batch(texts: RaggedArray) -> pa.Array:
        boundaries = chunking.cuts(texts)
        digests = hash_spans(texts.values, boundaries[:-1], boundaries[1:]).view(
            np.int64
        )
        packed = digests << _LENGTH_BITS | np.diff(boundaries)
        return (
            RaggedArray(packed, np.searchsorted(boundaries, texts.offsets))
            .as_sets()
            .to_lists()
        )

    @F.arrow_udf("array<long>")
    def chunk_digests(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                fingerprint_batch(RaggedArray.of_bytes(column[row_slice]))
                for row_slice in slice_rows_by_bytes(column)
            ]
        )

    return chunk_digests(text)


def total_chunk_bytes(chunks: Column) -> Column:
    """Return the total length in bytes of a fingerprint's chunks."""
    length_mask = (1 << _LENGTH_BITS) - 1
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(length_mask),
    )


def containment(part: Column, whole: Column) -> Column:
    """Return the fraction of ``part``'s bytes, from 0 to 1, in chunks that also occur in ``whole``.

    An empty ``part`` scores 1 if ``whole`` is also empty, and 0 otherwise.
    """
    shared_fraction = F.try_divide(
        total_chunk_bytes(F.array_intersect(part, whole)), total_chunk_bytes(part)
    )
    return F.coalesce(shared_fraction, (F.size(whole) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
    )
