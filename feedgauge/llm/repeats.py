"""Exact substring deduplication using a sparse distributed suffix array.

Every window of the minimum length has an *anchor* (a minimizer): the position, among its first
``reach``, whose following bytes have the lowest hash. Identical windows have their anchors at the
same offset, so only suffixes starting at anchors need sorting. Each suffix record carries the bytes
that its windows cover after (``ahead``) and before (``behind``) the anchor. The suffix's prefix is
common to all of those windows.

1. Count prefix hashes to filter out suffixes that cannot have a duplicate.
2. Range-partition the remaining suffixes into buckets of bounded size, using sampled boundaries.
   Sort each bucket with multikey quicksort and find duplicate windows from the longest common
   prefixes of adjacent suffixes.
3. A partition boundary may split a run of equal prefixes, which avoids skew when, say, a passage
   occurs in a third of all documents. To find duplicates across boundaries, each bucket emits its
   first and last run, deduplicated, for another sort pass with denser anchors. In the final pass
   every window is its own suffix, and equal suffixes always land in the same partition.

Hashes are only used to select candidates; every removal is confirmed by an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.columns import (
    join_annotations,
    prepare_join_sides,
    let,
    row_key,
    limit_arrow_batch_size,
    text_or_empty,
)
from feedgauge.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    split_batches,
    hash_spans,
)
from feedgauge.llm.suffix_sort import SortedStrings
from feedgauge.parallel import get_target_parallelism
from feedgauge.sources.scratch import materialize

BUCKET_BYTES = 16 << 20

# A row with null `behind` and `ahead` is a confirmed duplicate span rather than a suffix.
_SUFFIX_SCHEMA = "key binary, start long, end long, behind binary, ahead binary"
_SUFFIX_ARROW_TYPES = pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
_SUFFIX_COLUMNS = "key", "start", "end", "behind", "ahead"
_ANCHOR_DENSITY_FACTOR = 16

Suffix = tuple[bytes, int, int, bytes, bytes]


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add each document's duplicate spans (``removed``) and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also
    starts at another position, in the same or another text. All occurrences are removed. Spans are
    maximal and sorted, each with a ``start`` and an exclusive ``end``. ``kept`` is binary because a
    span may split a multi-byte character. Nothing is removed from null, empty or shorter texts.
    Rows with identical text count as duplicates of each other, regardless of their ids.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation.spans, F.array())
        deduplicated_text = let(
            text_or_empty().cast("binary"), lambda text: _remove_spans(text, spans)
        )
        return {"removed": spans, "kept": deduplicated_text}

    return join_annotations(
        documents,
        _find_duplicate_spans(texts, min_bytes, bucket_bytes),
        build_output_columns,
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    # Anchors fall in a window's first `reach` positions: a power of two, e.g. 256 for length 400.
    reach = 1 << (2 * length // 3).bit_length() - 1
    candidate_regions = _find_candidate_regions(texts, length, reach)
    pass_outputs = [
        materialize(
            candidate_regions.mapInArrow(
                partial(_generate_suffixes, length, reach), _SUFFIX_SCHEMA
            )
        )
    ]
    while reach:
        suffixes = pass_outputs[-1].filter(F.col("ahead").isNotNull())
        total_bytes = suffixes.select(F.sum(F.col("end") - F.col("start"))).first()[0]
        if not total_bytes:
            break
        num_buckets = max(
            get_target_parallelism(texts.sparkSession), total_bytes // bucket_bytes + 1
        )
        partition_cols = (
            ("ahead", "behind", "key", "start") if reach > 1 else ("ahead",)
        )
        next_reach = max(reach // _ANCHOR_DENSITY_FACTOR, 1) if reach > 1 else 0
        partitioned = suffixes.repartitionByRange(num_buckets, *partition_cols)
        find_duplicates = partial(_find_bucket_duplicates, length, reach, next_reach)
        pass_outputs.append(
            materialize(partitioned.mapInArrow(find_duplicates, _SUFFIX_SCHEMA))
        )
        reach = next_reach
    return _merge_spans(
        reduce(DataFrame.union, pass_outputs).filter(F.col("ahead").isNull())
    )


def _find_candidate_regions(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the text regions whose anchor prefix hashes repeat, each with its ``start`` offset."""
    prefix_hashes = materialize(
        texts.mapInArrow(
            partial(_hash_anchor_prefixes, length, reach),
            "key binary, start long, end long, lead long, n long",
        )
    )
    duplicate_hashes = (
        prefix_hashes.groupBy("lead").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)
    )
    candidate_spans = _merge_spans(
        prefix_hashes.join(
            materialize(duplicate_hashes.select("lead")), "lead", "left_semi"
        )
    )
    regions = F.transform(
        "spans",
        lambda span: F.struct(
            span.start.alias("start"),
            _slice_text(F.col("text"), span.start, span.end).alias("text"),
        ),
    )
    candidate_spans, candidate_texts, _ = prepare_join_sides(
        texts, F.col("key"), candidate_spans, "key"
    )
    return candidate_texts.join(candidate_spans, "key").select("key", F.inline(regions))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``key``."""
    span_window = Window.partitionBy("key").orderBy("start", "end")
    max_preceding_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            "key", "start", "end", (F.col("start") > max_preceding_end).alias("opens")
        )
        .withColumn("number", F.count_if("opens").over(span_window))
        .groupBy("key", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.length(text)))
    # Casting between binary and string preserves the bytes, even for a split multi-byte character.
    gaps = F.zip_with(
        starts, ends, lambda start, end: _slice_text(text, start, end).cast("string")
    )
    return F.array_join(gaps, "").cast("binary")


def _select_anchors(
    texts: RaggedArray, length: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's text index, first window start, position and last window end."""
    hashed_bytes = min(8, length - reach + 1)
    minimizers = (
        (sliding_uint64(texts.values) << 64 - 8 * hashed_bytes) * GOLDEN_RATIO_64
        >> 32
        << 32
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    for step in (1 << power for power in range(reach.bit_length() - 1)):
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
    window_counts = np.maximum(texts.lengths - length + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, texts.lengths - window_counts]
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    anchors = np.where(is_window_start, minimizers.astype(np.int32), -1)
    boundaries = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
    starts, stops = boundaries[:-1], boundaries[1:]
    starts, stops = starts[is_window_start[starts]], stops[is_window_start[starts]]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    return rows, starts, anchors[starts].astype(np.int64), stops - 1 + length


def _hash_anchor_prefixes(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's span and prefix hash, with one row per run of ``n`` equal hashes."""
    for batch in split_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        rows, starts, anchors, ends = _select_anchors(texts, length, reach)
        hashes = hash_spans(texts.values, anchors, anchors + length - reach + 1).view(
            np.int64
        )
        run_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(hashes, prepend=0)
        )
        counts = np.diff(run_starts, append=len(rows))
        text_offsets = texts.offsets[rows[run_starts]]
        columns = (
            starts[run_starts] - text_offsets,
            ends[run_starts + counts - 1] - text_offsets,
            hashes[run_starts],
            counts,
        )
        yield pa.record_batch(
            [batch["key"].take(rows[run_starts]), *columns],
            [*_SUFFIX_COLUMNS[:3], "lead", "n"],
        )


def _generate_suffixes(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, keys = RaggedArray.of_bytes(batch["text"]), batch["key"].tolist()
        data, offset_deltas = (
            texts.values.tobytes(),
            batch["start"].to_numpy() - texts.offsets[:-1],
        )
        yield _deduplicate_suffixes(
            (
                keys[row],
                start + offset_deltas[row],
                end + offset_deltas[row],
                data[start:anchor],
                data[anchor:end],
            )
            for row, start, anchor, end in zip(*_select_anchors(texts, length, reach))
        )


def _deduplicate_suffixes(suffixes: Iterable[Suffix]) -> pa.RecordBatch:
    """Deduplicate suffixes by content, adding span rows for all occurrences of each duplicate."""
    distinct = {}
    first_spans = set()
    duplicate_spans = []
    for suffix in suffixes:
        first_seen = distinct.setdefault(suffix[3:], suffix)
        if first_seen is not suffix:
            first_spans.add((*first_seen[:3], None, None))
            key, start, end = suffix[:3]
            if (
                duplicate_spans
                and duplicate_spans[-1][0] == key
                and duplicate_spans[-1][1] <= start <= duplicate_spans[-1][2] <= end
            ):
                start = duplicate_spans.pop()[1]
            duplicate_spans.append((key, start, end, None, None))
    rows = [*distinct.values(), *first_spans, *duplicate_spans]
    columns = [
        pa.array([row[i] for row in rows], arrow_type)
        for i, arrow_type in enumerate(_SUFFIX_ARROW_TYPES)
    ]
    return pa.record_batch(columns, _SUFFIX_COLUMNS)


def _find_bucket_duplicates(
    length: int, reach: int, denser: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans and its boundary runs, re-anchored every ``denser`` bytes."""
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches)
    ahead = SortedStrings(RaggedArray.of_bytes(bucket["ahead"]))
    behind = SortedStrings(RaggedArray.of_bytes(bucket["behind"]), backwards=True)
    anchors = bucket["start"].to_numpy() + behind.lengths
    starts, ends = anchors.copy(), anchors.copy()
    for lookback in range(reach):
        candidate_rows = np.flatnonzero(
            (behind.lengths >= lookback) & (ahead.lengths >= length - lookback)
        )
        window_ids = (
            ahead.runs(length - lookback)[candidate_rows] * len(bucket)
            + behind.runs(lookback)[candidate_rows]
        )
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        duplicate_rows = candidate_rows[counts[inverse] > 1]
        starts[duplicate_rows] = anchors[duplicate_rows] - lookback
        ends[duplicate_rows] = np.maximum(
            ends[duplicate_rows], starts[duplicate_rows] + length
        )
    nulls = pa.nulls(len(bucket), pa.binary())
    yield pa.record_batch(
        [bucket["key"], starts, ends, nulls, nulls], _SUFFIX_COLUMNS
    ).filter(ends > starts)
    if denser:
        run_ids = ahead.runs(length - reach + 1)
        boundary_suffixes = bucket.filter((run_ids == 0) | (run_ids == run_ids.max()))
        yield _deduplicate_suffixes(
            reanchored
            for suffix in zip(*boundary_suffixes.to_pydict().values())
            for reanchored in _densify_anchors(suffix, length, denser)
        )


def _densify_anchors(suffix: Suffix, length: int, reach: int) -> Iterator[Suffix]:
    """Re-anchor a suffix's windows every ``reach`` bytes, counting back from its current anchor."""
    key, start, _, behind, ahead = suffix
    data = behind + ahead
    last_window = len(data) - length
    for anchor in range(len(behind) % reach, last_window + reach, reach):
        span_start = max(anchor - reach + 1, 0)
        span_end = min(anchor, last_window) + length
        yield key, start + span_start, start + span_end, data[span_start:anchor], data[
            anchor:span_end
        ]
