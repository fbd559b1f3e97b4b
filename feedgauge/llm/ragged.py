"""Rows of unequal length as NumPy arrays, for the operators that work on bytes inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
# 2^64 over the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """The bytes of a string or binary column; null is empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> RaggedArray:
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, first: int, stop: int) -> RaggedArray:
        offsets = self.offsets[first : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """The first ``lengths[i]`` values of each row."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def padded(self, extra: int, filler: int = 0) -> RaggedArray:
        """Each row followed by ``extra`` fillers."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], extra), filler)
        return RaggedArray.of_lengths(values, self.lengths + extra)

    def as_sets(self) -> RaggedArray:
        """Each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        new = np.ones(len(values) + 1, bool)
        new[1:-1] = values[1:] != values[:-1]
        new[self.offsets] = True
        repeats = np.flatnonzero(~new)
        return RaggedArray(
            values[new[:-1]], self.offsets - np.searchsorted(repeats, self.offsets)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Each row as the bytes that its values have in memory."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` consecutive numbers from each ``starts[i]``, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def slice_rows_by_bytes(column: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Runs of whole rows with about ``size`` bytes, which keep working arrays small."""
    ends = np.cumsum(
        pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64
    )
    total = int(ends.max(initial=0)) + 1
    cuts = np.flatnonzero(np.diff(ends * round(total / size) // total)) + 1
    return [slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(column)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by ``row_slices`` of one column."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_rows_by_bytes(batch[column], size))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty ``data[start:end]``."""
    lengths = ends - starts
    limbs = (lengths + 7) >> 3
    inside = 8 * concat_ranges(0, limbs)
    left = (np.repeat(lengths, limbs) - inside).view(np.uint64)
    content = sliding_uint64(data)[
        np.repeat(starts, limbs) + inside
    ] << 64 - 8 * np.minimum(left, 8)
    sums = np.cumsum(mix64(content + left * GOLDEN_RATIO_64))[np.cumsum(limbs) - 1]
    return np.diff(sums, prepend=np.uint64(0))


def hash_words(texts: RaggedArray, folding: bytes) -> RaggedArray:
    """The hashes of each text's words: its runs of non-blanks after ``bytes.translate``."""
    data = np.frombuffer(texts.values.tobytes().translate(folding), np.uint8)
    inside = data != ord(" ")
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return RaggedArray(
        hash_spans(data, starts, ends), np.searchsorted(starts, texts.offsets)
    )
