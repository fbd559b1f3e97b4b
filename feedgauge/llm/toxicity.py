"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The classifier is trained on a bounded sample of labelled documents, and the thresholds are
calibrated on the remaining labelled ones. Scoring is a single pass over all texts, with no shuffle.
A score depends only on the text; the language only selects the threshold it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.columns import (
    prepare_join_sides,
    limit_arrow_batch_size,
    text_or_empty,
)
from feedgauge.llm.ragged import (
    RaggedArray,
    hash_words,
    slice_rows_by_bytes,
    split_batches,
)
from feedgauge.llm.text_cnn import TextCnnConfig, TextCnn, train_text_cnn
from feedgauge.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Punctuation and whitespace in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_CALIBRATION_SPLIT_DIVISOR = 10
_MIN_CALIBRATION_EXAMPLES = 5
_CANDIDATE_THRESHOLDS = np.arange(5, 96) / 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with a threshold for each language that had enough labels."""

    network: TextCnn
    thresholds: dict[str, float]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 12_000_000,
    config: TextCnnConfig = TextCnnConfig(),
    seed: int = 0,
) -> ToxicityModel:
    """Train a text classifier to predict ``labels.toxic`` (0 or 1, joined on ``doc_id``).

    Up to ``max_examples`` whole documents, totalling at most ``max_words``, are sampled by hash.
    A tenth of the sample is held out. The holdout and all labelled documents outside the sample
    calibrate the thresholds per ``lang``, which requires five examples of each class. Null labels
    and ids are ignored, an id with conflicting labels is toxic, and examples are deduplicated.
    Without toxic examples the model rejects nothing.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.col("lang").cast("string"))
    doc_labels = materialize(
        labels.select(
            F.col("doc_id").try_cast(texts.schema["doc_id"].dataType), "toxic"
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") != 0).cast("int").alias("toxic"))
    )
    sample = _sample_examples(texts, doc_labels, max_examples, max_words, seed)
    train_set = sample[: len(sample) - len(sample) // _CALIBRATION_SPLIT_DIVISOR]
    words = RaggedArray.of_lists(train_set["words"].combine_chunks())
    network = train_text_cnn(words, train_set["toxic"].to_numpy(), config, seed)
    train_hashes = documents.sparkSession.createDataFrame(train_set.select(["draw"]))
    scored = _score_examples(texts, doc_labels, network, seed)
    return ToxicityModel(
        network,
        _calibrate_thresholds(scored.join(F.broadcast(train_hashes), "draw", "anti")),
    )


def find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> float:
    """Return the threshold in [0.05, 0.95] with the fewest errors; ties go to the nearest to 0.5.

    Each (score, label) pair is weighted by ``counts``.
    """
    errors = (((scores >= _CANDIDATE_THRESHOLDS[:, None]) != labels) * counts).sum(
        axis=1
    )
    return float(
        _CANDIDATE_THRESHOLDS[
            np.lexsort([np.abs(_CANDIDATE_THRESHOLDS - DEFAULT_THRESHOLD), errors])[0]
        ]
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each document's ``score``, its language's ``threshold``, and a ``rejected`` flag.

    Every row is scored, and identical texts get identical scores. Null and empty texts score like
    a text with no known words. A null or unknown language uses ``DEFAULT_THRESHOLD``. A score
    equal to the threshold is rejected.
    """
    limit_arrow_batch_size(documents.sparkSession)
    network = model.network

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [network.scores(chunk) for chunk in _iter_hashed_words(texts)]
            )
        )

    map_args = [
        F.lit(value) for pair in sorted(model.thresholds.items()) for value in pair
    ]
    lang_threshold = F.create_map(*map_args).cast("map<string,double>")[
        F.col("lang").cast("string")
    ]
    scored = documents.withColumns(
        {
            "score": toxicity_udf(F.make_valid_utf8(text_or_empty())),
            "threshold": F.coalesce(lang_threshold, F.lit(DEFAULT_THRESHOLD)),
        }
    )
    return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents rejected by ``score_toxicity``, preserving the input schema."""
    wrapped = documents.select(F.struct("*").alias("row"), "text", "lang")
    return score_toxicity(wrapped, model).filter(~F.col("rejected")).select("row.*")


def _iter_hashed_words(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the texts' lowercased words as 32-bit hash buckets, one chunk of rows at a time."""
    for row_slice in slice_rows_by_bytes(texts):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts[row_slice]), _UNICODE_PUNCTUATION_PATTERN, " "
        )
        words = hash_words(RaggedArray.of_bytes(normalized), _NORMALIZATION_TABLE)
        yield RaggedArray(words.values.astype(np.int32), words.offsets)


def _sampling_hash(seed: int) -> Column:
    """Return a seeded hash of ``words`` and the label, so duplicate examples share a key."""
    return F.xxhash64(F.lit(seed), "words", "toxic").alias("draw")


def _score_examples(
    texts: DataFrame, doc_labels: DataFrame, network: TextCnn, seed: int
) -> DataFrame:
    """Score every labelled text with a non-null language. ``step`` is the score rounded down to
    the nearest candidate threshold, or 0 if it is below all of them."""
    bin_edges = np.append(0, _CANDIDATE_THRESHOLDS)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = list(_iter_hashed_words(batch["text"]))
            scores = np.concatenate([network.scores(chunk) for chunk in chunks])
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "toxic": batch["toxic"],
                    "step": bin_edges[
                        np.searchsorted(_CANDIDATE_THRESHOLDS, scores, "right")
                    ],
                    "words": pa.concat_arrays([chunk.to_lists() for chunk in chunks]),
                }
            )

    valid_texts = texts.dropna(subset=["doc_id", "lang"])
    labels_side, texts_side, _ = prepare_join_sides(
        valid_texts, F.col("doc_id"), doc_labels, "doc_id"
    )
    return (
        texts_side.join(labels_side, "doc_id")
        .select(F.make_valid_utf8(text_or_empty()).alias("text"), "lang", "toxic")
        .mapInArrow(
            score_batches, "lang string, toxic int, step double, words array<int>"
        )
        .select("lang", "toxic", "step", _sampling_hash(seed))
    )


def _calibrate_thresholds(examples: DataFrame) -> dict[str, float]:
    """Find each language's best threshold from distinct example counts per score bin and label."""
    histogram = examples.distinct().groupBy("lang", "step", "toxic").count()
    by_language = histogram.groupBy("lang").agg(
        F.collect_list(F.struct("step", "toxic", "count"))
    )
    thresholds = {}
    for language, bins in by_language.collect():
        binned_scores, labels, counts = map(np.array, zip(*bins))
        if np.bincount(labels, counts, minlength=2).min() >= _MIN_CALIBRATION_EXAMPLES:
            thresholds[language] = find_best_threshold(binned_scores, labels, counts)
    return thresholds


def _sample_examples(
    texts: DataFrame,
    doc_labels: DataFrame,
    max_examples: int,
    max_words: int,
    seed: int,
) -> pa.Table:
    """Collect a deduplicated sample of hashed ``words`` and labels, sorted by the ``draw`` hash."""

    @F.arrow_udf("array<int>")
    def hash_words_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk.to_lists() for chunk in _iter_hashed_words(column)]
        )

    sampled_labels = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(
        max_examples
    )
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            hash_words_udf(F.make_valid_utf8(text_or_empty())).alias("words"), "toxic"
        )
        .groupBy(_sampling_hash(seed), "toxic")
        .agg(F.first("words").alias("words"))
    )
    examples = examples.filter(F.size("words") <= max_words)
    sizes = (
        examples.select("draw", F.size("words"))
        .orderBy("draw")
        .limit(max_examples)
        .collect()
    )
    sample_size = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_words, "right"
    )
    within_budget = (
        F.col("draw") <= sizes[sample_size - 1].draw if sample_size else F.lit(False)
    )
    return examples.filter(within_budget).orderBy("draw").toArrow()
