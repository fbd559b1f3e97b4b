"""Test the toxicity classifier on held-out texts. The toxic phrases are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.llm import columns
from feedgauge.llm.queries import read_table, toxicity_scores
from feedgauge.llm.toxicity import (
    find_best_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple:
    """Build a row. 25% contain a toxic unigram and 25% a toxic bigram that is benign when reversed."""
    phrase = ["thanks", "lost get", "nitwit", "get lost"][number % 4]
    text = f"{generate_text(number % 23, number)} {phrase} {generate_text(number % 17, 5000 + number)}"
    return number, text, ["en", "de", None][number % 3]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 4 // 2) for n in range(1200)] + [
        (None, 1),
        (9001, None),
        (3, 0),
        (3, 1),
    ]
    documents_df = make_corpus_df(spark, [*map(example, range(1200)), *EDGE_CASE_ROWS])
    return fit_toxicity(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_learns_unigrams_and_bigrams(spark, model):
    scored_rows = score_toxicity(
        make_corpus_df(spark, map(example, range(2000, 2400))), model
    ).collect()
    assert (
        np.mean([row.rejected == (row.doc_id % 4 >= 2) for row in scored_rows]) >= 0.98
    )
    assert set(model.thresholds) == {"en", "de"}
    assert all(
        row.threshold == model.thresholds.get(row.lang, 0.5) for row in scored_rows
    )


def test_score_depends_only_on_full_text(spark, model):
    rows = [*EDGE_CASE_ROWS, *((7, text, "de", "web") for _, text in EDGE_CASE_ROWS)]
    scored_rows = score_toxicity(make_corpus_df(spark, rows), model).collect()
    scores = {(row.text or "", row.score) for row in scored_rows}
    assert len(scores) == len({text for text, _ in scores})
    assert all(0 <= score <= 1 for _, score in scores) and dict(scores)[""] < 0.5
    documents_df = make_corpus_df(
        spark, [(1, f"{LONG_TEXT} «NITWIT»"), (2, "thanks"), (3, None)]
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert sorted(filtered_df.select("doc_id", "score").collect()) == [
        (2, "own score"),
        (3, "own score"),
    ]


def test_best_threshold_minimizes_errors():
    labels = np.array([0, 0, 1, 1])
    assert find_best_threshold(np.array([0.1, 0.2, 0.3, 0.9]), labels) == 0.3
    assert find_best_threshold(np.array([0.1, 0.695, 0.8, 0.9]), labels) == 0.7
    assert find_best_threshold(np.array([0.1, 0.2, 0.8, 0.9]), labels) == 0.5


@pytest.mark.parametrize("broadcast_bytes", [columns.BROADCAST_BYTES, -1])
def test_rare_language_is_calibrated_on_all_its_labels(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", broadcast_bytes)
    labels_df = spark.createDataFrame(
        [(n, n % 4 // 2) for n in range(3000)], LABELS_SCHEMA
    )
    last_in_sample_order = labels_df.orderBy(F.xxhash64(F.lit(0), "doc_id")).tail(60)
    rare_lang_labels = dict(last_in_sample_order)
    rows = [
        (*example(n)[:2], "eu" if n in rare_lang_labels else "en") for n in range(3000)
    ]
    documents_df = make_corpus_df(spark, rows)
    fitted_model = fit_toxicity(documents_df, labels_df, max_examples=100)
    scored_rows = score_toxicity(
        documents_df.filter("lang = 'eu'"), fitted_model
    ).collect()
    scores, labels = np.array(
        [(row.score, rare_lang_labels[row.doc_id]) for row in scored_rows]
    ).T
    assert (
        fitted_model.thresholds.get("eu") == find_best_threshold(scores, labels) != 0.5
    )


def test_calibration_excludes_duplicates_of_training_examples(spark):
    rows = [(n, example(n % 40)[1], "en") for n in range(400)]
    labels_df = spark.createDataFrame(
        [(n, n % 4 // 2) for n in range(400)], LABELS_SCHEMA
    )
    assert fit_toxicity(make_corpus_df(spark, rows), labels_df).thresholds == {}


def test_untrained_model_rejects_nothing(spark):
    untrained_model = fit_toxicity(
        make_corpus_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_corpus_df(spark, []), untrained_model).collect() == []
    assert (
        drop_toxic(
            make_corpus_df(spark, map(example, range(8))), untrained_model
        ).count()
        == 8
    )


def test_held_out_recall_on_sample_tables(spark, large_folder):
    labels_df = read_table(spark, large_folder, "labels")
    labelled_df = toxicity_scores(spark, large_folder).join(labels_df, "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("toxic")).cast("int"))
    recall = dict(
        labelled_df.filter("held_out").groupBy("toxic").agg(accuracy).collect()
    )
    assert recall[0] >= 0.99 and recall[1] >= 0.9
