"""End-to-end corpus pipeline tests on a small synthetic corpus with one test case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)
from tests.llm.test_tokens import assert_round_trip

BENCHMARK_ITEM = generate_text(30, 900)
CLEAN_ROWS = [(n, generate_text(60, n)) for n in range(150)] + [
    (200, generate_text(300, 200))
]
TOXIC_ROWS = [
    (n, f"{generate_text(30, n)} nitwit {generate_text(30, n + 500)}")
    for n in range(150, 200)
]
DUPLICATE_ROWS = [
    (201, generate_text(300, 200)),
    (202, replace_random_words(generate_text(300, 200), 2, 1)),
]
CONTAMINATED_ROW = (203, f"{generate_text(40, 203)} {BENCHMARK_ITEM}")
PERSONAL, MASKED = (
    (204, f"{generate_text(40, 204)} {email}")
    for email in ("kim@example.org", "[EMAIL]")
)


def write_inputs(spark, folder, rows: list[tuple]) -> str:
    labels = [(n, int(n >= 150)) for n in range(190)]
    tables = {
        "documents": make_corpus_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    folder = write_inputs(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *TOXIC_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            PERSONAL,
            *EDGE_CASE_ROWS,
        ],
    )
    output_dir = f"{folder}/output"
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, folder):
        return docs.filter(F.raise_error("stopped").isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, output_dir)
    completed_stages = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    segments = corpus_pipeline.run(spark, folder, output_dir).collect()

    retained_rows = [*CLEAN_ROWS, *set(EDGE_CASE_ROWS)]
    expected = {
        "toxicity/attempt_1": [
            *CLEAN_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            PERSONAL,
            *EDGE_CASE_ROWS,
        ],
        "near_duplicates/attempt_1": [*retained_rows, CONTAMINATED_ROW, PERSONAL],
        "decontamination/attempt_2": [*retained_rows, PERSONAL],
        "pii/attempt_1": [*retained_rows, MASKED],
    }
    for path, rows in expected.items():
        stage_df = spark.read.parquet(f"{output_dir}/{path}")
        assert (
            stage_df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        )
        assert_same_rows(
            stage_df.select("doc_id", "text", "n_chars", "spans"),
            [
                (n, text, None if text is None else len(text), "own spans")
                for n, text in rows
            ],
        )
    assert_round_trip(segments, [*retained_rows, MASKED], 1024)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
