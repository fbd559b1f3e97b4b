"""Test contamination detection on true leaks and near misses. The benchmark items are synthetic."""

from __future__ import annotations

import pytest

from feedgauge.llm import columns
from feedgauge.llm.decontamination import drop_contaminated, detect_contamination
from tests.compare import assert_same_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

WORD_PROBLEM_TEMPLATE = (
    "{0} buys {2} {3} of flour at the market and gives {4} {5} to {1}. How much flour does {6}"
    " have left after visiting {1}?"
)
BENCHMARK_ITEM = WORD_PROBLEM_TEMPLATE.format("Tom", "Ann", 12, "kg", 5, "kg", "Tom")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (2, generate_text(40, 1)),
    (3, "Name the longest river of Peru."),
    (4, "1 1 2 3 5 8 13 21 34 55"),
    (5, "too short"),
    (6, None),
    (7, ""),
    (8, BENCHMARK_ITEM),
    (None, generate_text(20, 2)),
]
ITEM_VARIANT = WORD_PROBLEM_TEMPLATE.format(
    "Élodie", "Bo", "1,250.5", "pounds", "seven", "pounds", "Élodie"
)
# Each case is (passage, leaked item ids, whether it matches only with substituted values).
CASES = [
    (BENCHMARK_ITEM, [1], False),
    (BENCHMARK_ITEM.upper().replace(" ", "!! "), [1], False),
    (BENCHMARK_ITEM.lower(), [1], False),
    (ITEM_VARIANT, [1], True),
    (
        f"{ITEM_VARIANT} {WORD_PROBLEM_TEMPLATE.format('Li', 'Uma', 3, 'g', 1, 'g', 'Li')}",
        [1],
        True,
    ),
    (WORD_PROBLEM_TEMPLATE.format("Li", "Uma", 3, "g", 1, "g", "Sam"), [], False),
    (WORD_PROBLEM_TEMPLATE.format("Li", "Li", 3, "g", 1, "g", "Li"), [], False),
    (WORD_PROBLEM_TEMPLATE.format("Li", "Uma", 3, "g", 1, "miles", "Li"), [], False),
    (f"{generate_text(40, 1)} {BENCHMARK_ITEM}", [1, 2], False),
    (" ".join(generate_text(40, 1).split()[5:18]), [2], False),
    (" ".join(generate_text(40, 1).split()[5:17]), [], False),
    (
        " inserted ".join(
            " ".join(generate_text(40, 1).split()[i : i + 10]) for i in (0, 10)
        ),
        [2],
        False,
    ),
    ("Name the longest river of Chile.", [3], True),
    ("1 1 2 3 5 8 13 21 34 55", [4], False),
    ("2 2 4 6 10 16 26 42 68 110", [], False),
    ("too short", [], False),
]


@pytest.fixture
def benchmark_table(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_detects_leaks_and_ignores_near_misses(
    spark, monkeypatch, benchmark_table, broadcast_bytes
):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"{generate_text(30, 50 + n)} {case[0]} {generate_text(9, 90 + n)}"
        for n, case in enumerate(CASES)
    ]
    result_df = detect_contamination(
        make_corpus_df(spark, enumerate(texts)), benchmark_table
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "contaminated", "item_ids", "reparameterised", "words"
        ),
        [
            (n, bool(item_ids), item_ids, is_variant, "own words")
            for n, (_, item_ids, is_variant) in enumerate(CASES)
        ],
    )


def test_drops_only_contaminated_rows_despite_null_and_duplicate_ids(
    spark, benchmark_table
):
    contaminated_rows = [
        (None, BENCHMARK_ITEM),
        (9008, BENCHMARK_ITEM),
        (9008, BENCHMARK_ITEM),
        (1, f"{LONG_TEXT} {generate_text(20, 2)}"),
    ]
    documents_df = make_corpus_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_df = drop_contaminated(documents_df, benchmark_table)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_detects_items_of_different_lengths_in_one_scan(spark):
    items = [
        (num_words, generate_text(num_words, num_words)) for num_words in range(4, 10)
    ]
    rows = [
        (num_words, f"{generate_text(20, -num_words * 100)} {text}")
        for num_words, text in items
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    documents_df = make_corpus_df(spark, rows)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = detect_contamination(
        documents_df.mapInArrow(count_rows, documents_df.schema), benchmark_df
    )
    assert rows_read.value == len(rows)
    assert_same_rows(
        result_df.select("doc_id", "item_ids", "matched_words"),
        [
            (4, [], 0),
            *((num_words, [num_words], num_words) for num_words in range(5, 10)),
        ],
    )


def test_empty_tables(spark, benchmark_table):
    assert (
        detect_contamination(make_corpus_df(spark, []), benchmark_table).collect() == []
    )
    assert (
        drop_contaminated(
            make_corpus_df(spark, [(1, BENCHMARK_ITEM)]), benchmark_table.limit(0)
        ).count()
        == 1
    )
