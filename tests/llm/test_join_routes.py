"""Test that broadcast, Bloom filter and shuffle joins annotate the same documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import columns, key_filter
from feedgauge.llm.columns import join_annotations, row_key
from feedgauge.llm.jaccard_join import drop_near_duplicates
from feedgauge.llm.key_filter import split_by_bloom_filter
from feedgauge.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)


@pytest.fixture(params=["broadcast", "filter", "crowded filter", "shuffle"])
def any_route(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(columns, "BROADCAST_BYTES", -1)
    if request.param == "crowded filter":
        monkeypatch.setattr(key_filter, "WORDS", 1)
    if request.param == "shuffle":
        monkeypatch.setattr(columns, "CAPACITY", -1)


@pytest.fixture
def filtered(monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", -1)


def test_bloom_filter_passes_all_keys_with_few_false_positives_and_no_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "WORDS", 256)
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(21_000), F.col("id"), spark.range(1_000)
    )
    candidate_ids, rejected_ids = (
        [row.id for row in df.collect()] for df in (candidates_df, rejected_df)
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(21_000))
    assert min(rejected_ids) >= 1_000 and len(candidate_ids) < 1_400
    for df in (candidates_df, rejected_df):
        assert (
            "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("remainder", [0, 2], ids=["some findings", "no findings"])
def test_joins_each_row_to_its_annotation(spark, any_route, remainder):
    rows = [*((n, generate_text(5, n)) for n in range(60)), *EDGE_CASE_ROWS]
    documents_df = make_corpus_df(spark, rows)
    lengths_df = documents_df.select(
        row_key().alias("key"), F.length("text").alias("chars")
    ).distinct()
    annotations_df = lengths_df.filter(F.col("chars") % 2 == remainder)
    result_df = join_annotations(
        documents_df, annotations_df, lambda annotation: {"chars": annotation.chars}
    )
    expected = [
        (
            doc_id,
            len(text) if text is not None and len(text) % 2 == remainder else None,
            "own key",
        )
        for doc_id, text in rows
    ]
    assert result_df.columns == [*documents_df.columns, "chars"]
    assert_same_rows(result_df.select("doc_id", "chars", "key"), expected)


def test_drops_near_duplicates_with_bloom_filter_join(spark, filtered):
    text = generate_text(200, 1)
    duplicate_row = (None, generate_text(50, 2))
    expected = [(1, text), duplicate_row, (4, generate_text(50, 3)), (5, None)]
    documents_df = make_corpus_df(
        spark,
        [
            *expected,
            duplicate_row,
            (2, text),
            (3, replace_random_words(text, 1, 4)),
            (None, text),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(documents_df).select("doc_id", "text"), expected
    )


def test_removes_duplicate_substrings_with_bloom_filter_join(spark, filtered):
    passage = generate_text(150, 1)
    unique_text = generate_text(150, 2)
    documents_df = make_corpus_df(
        spark, [(1, f"A{passage}B"), (2, f"C{passage}D"), (3, unique_text), (4, None)]
    )
    result_df = remove_duplicate_substrings(documents_df).select(
        "doc_id", F.col("kept").cast("string")
    )
    assert_same_rows(result_df, [(1, "AB"), (2, "CD"), (3, unique_text), (4, "")])
