"""Test encoding, length histograms and packing against the tokenizer and a sequential round-robin."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm.encoding import CachingEncoder, read_tokenizer
from feedgauge.llm.packing import DeficitRoundRobin, pack_documents, assemble_sequences
from feedgauge.llm.ragged import RaggedArray
from feedgauge.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text

TEXT_FRAGMENTS = [*" \n\t  　\x85\x1cab'sé1.<€😀", "  ", " the", "<|endoftext|>"]
SOURCES = ["web", "web", "web", "books", "code", None]
ROWS = [(n, generate_text(40 + n % 90, n), "en", SOURCES[n % 6]) for n in range(240)]


@cache
def tokenizers() -> tuple[Tokenizer, CachingEncoder]:
    return Tokenizer.from_str(read_tokenizer()), CachingEncoder(read_tokenizer())


@cache
def plain_ids(text: str | None) -> list[int]:
    return tokenizers()[0].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_tokenizer(texts):
    ids = tokenizers()[1].encode(RaggedArray.of_bytes(pa.array(texts)))
    assert ids.to_lists().tolist() == [plain_ids(text) for text in texts]


def test_length_histogram_truncation_totals_and_quantiles(spark):
    rows = ROWS + EDGE_CASE_ROWS
    lengths = sorted(len(plain_ids(row[1])) for row in rows)
    histogram_df = compute_length_histogram(make_corpus_df(spark, rows))

    def expected_stats(limit: int) -> tuple:
        over_limit = [n for n in lengths if n > limit]
        retained_tokens = sum(min(n, limit) for n in lengths)
        share_within_limit = 1 - len(over_limit) / len(rows)
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            retained_tokens,
            share_within_limit,
        )

    assert_same_rows(
        histogram_df,
        [(*expected_stats(n), len(rows), sum(lengths)) for n in set(lengths)],
    )
    limits = [0, 100, 101, 1024, 10**9]
    quantiles = [0.25, 0.5, 0.99, 1]
    expected = [
        (limit, expected_stats(limit)[2], expected_stats(limit)[4]) for limit in limits
    ]
    assert_same_rows(compute_truncation_totals(histogram_df, limits), expected)
    expected = [(float(q), lengths[math.ceil(q * len(rows)) - 1]) for q in quantiles]
    assert_same_rows(compute_length_quantiles(histogram_df, quantiles), expected)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 99)), min_size=1),
    st.integers(1, 5),
)
def test_positions_match_sequential_deficit_round_robin(queues, granule):
    sizes, weights = np.array(queues).T
    schedule = DeficitRoundRobin.for_shares(sizes, weights / weights.sum(), 16, granule)
    remaining, deficits, service_order = sizes.copy(), np.zeros_like(sizes), []
    while remaining.any():
        granules, deficits = np.divmod(deficits + schedule.quanta, 1 << 16)
        dequeued = np.minimum(granules * granule, remaining)
        remaining -= dequeued
        service_order += np.repeat(np.arange(len(sizes)), dequeued).tolist()
    row_indices, starts, positions = schedule.runs(
        np.arange(len(sizes)), np.zeros_like(sizes), sizes
    )
    run_starts = [
        i
        for i, queue in enumerate(service_order)
        if i == 0 or service_order[i - 1] != queue
    ]
    expected = [
        (service_order[i], service_order[:i].count(service_order[i]), i)
        for i in run_starts
    ]
    assert sorted(zip(row_indices, starts, positions)) == sorted(expected)


def assert_round_trip(segments: list, rows: list[tuple], window: int) -> None:
    texts = defaultdict(set)
    for row in rows:
        texts[row[0]].add(row[1])
    position, token_counts = 0, Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(position, window) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length <= window - segment.offset
        position += segment.length
        ids = enumerate(np.frombuffer(segment.ids, "<u4").tolist(), segment.start)
        token_counts.update(
            (segment.doc_id, segment.doc_tokens, *entry) for entry in ids
        )
    tokenized_docs = [(row[0], [*plain_ids(row[1]), 0]) for row in rows]
    expected = (
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )
    assert token_counts == Counter(expected)


def count_tokens_per_window(segments: list, source: str | None) -> np.ndarray:
    source_lengths = [
        segment.length * (segment.source == source) for segment in segments
    ]
    return np.bincount([segment.sequence_id for segment in segments], source_lengths)


def test_windows_match_corpus_mixture_regardless_of_partitioning(spark):
    packed_df = pack_documents(make_corpus_df(spark, ROWS), window=256)
    segments = packed_df.collect()
    assert_round_trip(segments, ROWS, 256)
    total_tokens = sum(segment.length for segment in segments)
    for source in set(SOURCES):
        token_counts = count_tokens_per_window(segments, source)
        assert (
            np.abs(token_counts[:-1] - 256 * token_counts.sum() / total_tokens).max()
            <= 4
        )
    assert_same_rows(
        pack_documents(make_corpus_df(spark, ROWS[::-1], partitions=7), window=256),
        segments,
    )
    sequence_lengths = [
        len(row.ids) // 4
        for row in assemble_sequences(packed_df).orderBy("sequence_id").collect()
    ]
    assert sequence_lengths == [256] * (total_tokens // 256) + [total_tokens % 256]


def test_target_shares_hold_until_queue_is_exhausted(spark):
    segments = pack_documents(
        make_corpus_df(spark, ROWS), 200, {"code": 0.6, "web": 0.3}
    ).collect()
    assert_round_trip(segments, ROWS, 200)
    code_tokens = count_tokens_per_window(segments, "code")
    web_tokens = count_tokens_per_window(segments, "web")
    last_code_window = np.flatnonzero(code_tokens)[-1]
    assert (
        np.abs(code_tokens[:last_code_window] - 120).max() <= 2
        and np.abs(web_tokens[:last_code_window] - 60).max() <= 2
    )
    assert web_tokens[
        last_code_window + 1 : last_code_window + 41
    ].mean() == pytest.approx(150, abs=2)


def test_packing_is_lossless_with_edge_cases_and_more_sources_than_queues(spark):
    rows = ROWS + EDGE_CASE_ROWS
    assert_round_trip(
        pack_documents(make_corpus_df(spark, rows), queues=1, granule=64).collect(),
        rows,
        1024,
    )


@pytest.mark.parametrize("options", [{}, {"queues": 4}, {"targets": {"site 7": 0.005}}])
def test_per_window_shares_hold_with_many_sources(spark, options):
    sources = [None, *(f"site {n}" for n in range(1, 200))]
    rows = [
        (n, generate_text(40 + n % 23, n), "en", sources[n % 200]) for n in range(400)
    ]
    segments = pack_documents(make_corpus_df(spark, rows), **options).collect()
    assert_round_trip(segments, rows, 1024)
    token_counts = np.zeros((200, max(segment.sequence_id for segment in segments) + 1))
    for segment in segments:
        token_counts[segment.doc_id % 200, segment.sequence_id] += segment.length
    expected_counts = (
        1024 * token_counts.sum(axis=1, keepdims=True) / token_counts.sum()
    )
    # A window boundary may fall just before or just after a source's round-robin turn.
    assert (np.abs(token_counts - expected_counts)[:, :-1] <= expected_counts + 2).all()
    assert np.abs(token_counts - expected_counts)[:, :-1].mean() < 1


def test_empty_table(spark):
    assert pack_documents(make_corpus_df(spark, [])).collect() == []
    assert compute_length_histogram(make_corpus_df(spark, [])).collect() == []
