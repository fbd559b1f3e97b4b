"""Sets of word shingles and their overlaps, within one task."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np

from feedgauge.llm.ragged import GOLDEN_RATIO_64, RaggedArray, hash_words, mix64

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)
_WORDS_PER_BATCH = 1 << 17


def compute_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Each text's distinct runs of ``width`` words, as sorted 64-bit hashes.

    Words are separated by ASCII white space, and A to Z count as a to z. A text with fewer words
    has its whole sequence as one shingle, and one without words has none.
    """
    words = hash_words(texts, _NORMALIZATION_TABLE)
    spaced = words.padded(width - 1)
    runs = spaced.values.copy()
    for step in range(1, width):
        runs[:-step] = runs[:-step] * GOLDEN_RATIO_64 + spaced.values[step:]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return (
        RaggedArray(mix64(runs).view(np.int64), spaced.offsets).heads(counts).as_sets()
    )


def overlaps(sets: RaggedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values the sets ``left[i]`` and ``right[i]`` share, counted on bitmaps."""
    common = np.zeros(len(left), np.int64)
    if not len(left):
        return common
    distinct, bit = np.unique(sets.values, return_inverse=True)
    width = len(distinct) // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.int64)
    np.add.at(bitmaps, sets.owners * width + bit // 64, 1 << bit % 64)
    bitmaps = bitmaps.view(np.uint64).reshape(-1, width)
    step = max(_WORDS_PER_BATCH // width, 1)
    for first in range(0, len(left), step):
        some = slice(first, first + step)
        common[some] = np.bitwise_count(bitmaps[left[some]] & bitmaps[right[some]]).sum(
            axis=1
        )
    return common
