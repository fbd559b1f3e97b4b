"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from feedgauge.llm import columns, jaccard_join
from feedgauge.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(jaccard_join, "_MOST_BLOCKS_PAIRED", 4)
    monkeypatch.setattr(jaccard_join, "EDGES_IN_MEMORY", 50)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, config.words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= config.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id, degree)
        for row, shingle_set, min_id, degree in zip(
            rows, shingle_sets, min_ids, degrees
        )
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build near duplicates around the thresholds, a chain, boilerplate and tiny vocabularies."""
    rng = random.Random(5)
    passage = generate_text(60, 99)
    texts = [
        replace_random_words(generate_text(150, 1), rng.randint(0, 5), seed)
        for seed in range(70)
    ]
    texts += [
        replace_random_words(generate_text(30 + 7 * (n // 4), n // 4 + 2), n % 4, n)
        for n in range(80)
    ]
    texts += [
        " ".join(generate_text(400, 98).split()[i : i + 100]) for i in range(0, 300, 6)
    ]
    texts += [f"{generate_text(n, 200 + n)} {passage}" for n in range(40)]
    texts += [
        " ".join(rng.choices(["a", "B", "b", "É"], k=rng.randint(1, 9)))
        for _ in range(80)
    ]
    texts += [passage, passage.upper(), passage.replace(" ", "\n\t"), passage, passage]
    # Pairs exactly at the thresholds: 17 of 20 four-word shingles and 16 of 20 five-word shingles.
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (20, 23)]
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (20, 24)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, passage)]


@pytest.mark.parametrize(
    "rule, broadcast_bytes",
    [
        (SimilarityConfig(4, 85), 1 << 20),
        (SimilarityConfig(5, 80, orders=4, block_rows=5), -1),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, rule, broadcast_bytes
):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_near_duplicate_rows()
    assert_same_rows(
        find_near_duplicates(make_corpus_df(spark, rows), rule), brute_force(rows, rule)
    )


def test_components_match_brute_force_without_link_counts(spark):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(4, 85, block_rows=4)
    result_df = find_near_duplicates(
        make_corpus_df(spark, rows), config, count_links=False
    )
    assert_same_rows(result_df, [row[:3] for row in brute_force(rows, config)])


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(block_rows=7)
    documents_df = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df, config)
    expected = {
        row
        for row, reference in zip(rows, brute_force(rows, config))
        if reference[0] == reference[2]
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "own row") for row in expected],
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []
