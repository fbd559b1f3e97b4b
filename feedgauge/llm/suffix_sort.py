"""Sort a bucket's suffixes and compute the longest common prefix (LCP) of adjacent suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedgauge.llm.ragged import RaggedArray, concat_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the row indices that sort a token matrix lexicographically.

    Each range of rows is partitioned three ways around one token of a pivot row, and only the equal
    partition advances to the next token (Bentley and Sedgewick, 1997). Each iteration partitions
    all unsorted ranges at once.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = concat_ranges(starts, sizes)
        tokens = keys[order[positions], depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (tokens >= pivots) + (tokens > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Sort ranks and LCP array for a collection of bounded-length byte strings."""

    def __init__(self, strings: RaggedArray, backwards: bool = False) -> None:
        self.lengths = strings.lengths
        data = strings.values
        starts = strings.offsets[:-1]
        if backwards:
            data, starts = data[::-1], len(data) - strings.offsets[1:]
        width = self.lengths.max() // 8 * 8 + 8
        padded = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        padded *= np.arange(width) < self.lengths[:, None]
        # Tokens are eight bytes wide. A final length token distinguishes padding from zero bytes.
        tokens = np.column_stack([padded.view(">u8"), self.lengths.astype(np.uint64)])
        order = multikey_quicksort(tokens)
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))
        padded = padded[order]
        lengths = self.lengths[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        self._common = np.concatenate([[width], mismatches.argmax(axis=1)])

    def runs(self, length: int) -> np.ndarray:
        """Return each string's run id. Strings in a run share a prefix of ``length`` bytes."""
        return np.cumsum(self._common < length)[self._rank]
