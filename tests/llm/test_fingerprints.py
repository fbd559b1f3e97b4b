"""Test content-defined chunking and containment against a byte-by-byte reference implementation."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.llm.fingerprints import (
    _GEAR_TABLE,
    ChunkingConfig,
    fingerprint_to_hex,
    containment,
    fingerprint,
)
from feedgauge.llm.ragged import RaggedArray
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text


def reference_chunks(data: bytes) -> list[bytes]:
    chunks, start, gear_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        gear_hash = (2 * gear_hash + int(_GEAR_TABLE[byte])) % 2**32
        size = end - start
        if (
            end == len(data)
            or size == 256
            or size >= 32
            and gear_hash >> (24 if size < 64 else 28) == 0
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=700)
        | st.integers(0, 200).map(lambda n: generate_text(n, n).encode())
    )
)
def test_chunk_boundaries_match_rolling_gear_hash(texts):
    ragged = RaggedArray.of_bytes(pa.array(texts, pa.binary()))
    chunks = (
        RaggedArray(ragged.values, ChunkingConfig().cuts(ragged)).to_binary().tolist()
    )
    assert chunks == [chunk for text in texts for chunk in reference_chunks(text)]


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = generate_text(800, 1)
    other = generate_text(800, 2)
    pairs = [
        (text, text),
        (text, f"moved {text}"),
        (text, other + text),
        (other + text, text),
    ]
    pairs += [(text, other), ("", ""), (None, ""), ("", text), (text, None)]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    scores = [
        row[0]
        for row in pairs_df.select(containment(*map(fingerprint, "ab"))).collect()
    ]
    for (a, b), score in zip(pairs[:5], scores):
        chunks_a, chunks_b = (set(reference_chunks(side.encode())) for side in (a, b))
        assert score == pytest.approx(
            sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        )
    assert scores[1] > 0.9 and scores[2] > 0.9 and 0.4 < scores[3] < 0.55
    assert [scores[0], *scores[4:]] == [1, 0, 1, 1, 0, 0]


def test_fingerprints_are_unique_per_text_and_stable_across_batches(spark):
    rows = (
        make_corpus_df(spark, EDGE_CASE_ROWS * 2)
        .select("text", fingerprint_to_hex(fingerprint(F.col("text"))))
        .collect()
    )
    assert len(rows) == 2 * len(EDGE_CASE_ROWS)
    pairs = {(text or "", digest) for text, digest in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert ("", "") in pairs


def test_empty_table_and_invalid_chunk_size(spark):
    assert make_corpus_df(spark, []).select(fingerprint("text")).collect() == []
    with pytest.raises(ValueError):
        ChunkingConfig(shortest=8)
