"""Test duplicate substring removal against a brute-force count of all sliding windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import columns
from feedgauge.llm.repeats import remove_duplicate_substrings
from feedgauge.llm.suffix_sort import multikey_quicksort
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = remove_duplicate_substrings(
        make_corpus_df(spark, rows), length, **options
    ).collect()
    assert {row.spans for row in actual} <= {"own spans"}
    assert_same_rows(
        [
            (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
            for row in actual
        ],
        brute_force(rows, length),
    )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4)))
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 4))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[i] for i in order] == sorted(rows)


def test_shared_passages_near_duplicates_and_edge_cases(spark):
    rng = random.Random(3)
    passage = generate_text(300, 1)
    letters = "".join(rng.choices("abcdefgh", k=1200))
    texts = [
        f"{generate_text(30, n)} {passage} {generate_text(30, -n)}"
        for n in range(10, 90)
    ]
    texts += [
        generate_text(400, 2)[rng.randrange(1500) :][: rng.randint(340, 420)]
        for _ in range(90)
    ]
    texts += [replace_random_words(generate_text(500, 3), 4, n) for n in range(20)]
    texts += [
        f"{delimiter}{letters[:399]}{delimiter}{letters[400:800]}{delimiter}"
        for delimiter in "12"
    ]
    texts += [
        f"<{letters[800:]}>{letters[800:]}",
        "ab" * 200 + "a",
        "cd" * 201,
        "é" * 201,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400, bucket_bytes=30_000
    )


@pytest.mark.parametrize(
    "length, alphabet", [(3, "abcdefghijklmnop\0é"), (14, "a\0"), (50, "a" * 14 + "é")]
)
def test_duplicate_runs_spanning_bucket_boundaries(
    spark, monkeypatch, length, alphabet
):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", -1)
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 150))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_empty_null_and_short_inputs_are_unchanged(spark):
    assert_matches_brute_force(spark, [], 400)
    assert_matches_brute_force(spark, [(1, None), (2, "short")], 400)
