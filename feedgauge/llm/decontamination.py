"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Benchmark items and documents are normalized to templates and joined on their n-gram hashes.
Matching n-grams that place an item at the same document offset form an alignment. An alignment
counts if it is verbatim or its slot substitutions are consistent: values repeated in the item are
repeated in the document, and distinct names stay distinct. Only matching n-grams are shuffled,
unless the benchmark is too large to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.columns import (
    join_annotations,
    broadcast_if_small,
    row_key,
    text_or_empty,
)
from feedgauge.llm.templates import NAME, is_slot, to_template, tokenize_words


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item has leaked if matching n-grams of ``window`` words cover at least ``matched_words`` of
    its words, or all of them. An item shorter than ``window`` is a single n-gram, and one shorter
    than ``shortest_item`` is skipped as too common. An n-gram with fewer than ``fixed_words``
    non-slot words is too generic and must match verbatim.
    """

    window: int = 8
    matched_words: int = 13
    shortest_item: int = 5
    fixed_words: int = 3


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Annotate documents with the ``benchmark`` items (``item_id``, ``text``) they contain.

    Adds ``contaminated``, the sorted ``item_ids``, the ``matched_words`` of the best match, and
    ``reparameterised``: whether any item matched only with substituted slot values. Matching
    ignores case and punctuation. Null and empty texts never match, on either side. Items with the
    same words are reported under their smallest id. Rows are evaluated by text, regardless of id.
    """

    def build_result_columns(annotation: Column) -> dict[str, Column]:
        return {
            "contaminated": annotation.isNotNull(),
            "item_ids": F.coalesce(annotation.item_ids, F.array()),
            "matched_words": F.coalesce(annotation.matched_words, F.lit(0)),
            "reparameterised": F.coalesce(annotation.reparameterised, F.lit(False)),
        }

    benchmark_ngrams = broadcast_if_small(_extract_benchmark_ngrams(benchmark, rule))
    return join_annotations(
        documents,
        _aggregate_leaked_items(_match_ngrams(documents, benchmark_ngrams, rule), rule),
        build_result_columns,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination`` and return the rest unchanged."""
    wrapped = documents.select(F.struct("*").alias("row"), "doc_id", "text")
    return (
        detect_contamination(wrapped, benchmark, rule)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _extract_ngrams(
    texts: DataFrame, widths: Column, rule: ContaminationRule
) -> DataFrame:
    """Extract the n-grams of ``words`` for each of the ``widths`` in a single pass over the texts.

    Each n-gram has its ``width``, start position (``at``) and ``template_hash``.
    """
    start, width = F.col("at"), F.col("width")
    hashes = F.transform(to_template(F.col("words")), lambda token: F.xxhash64(token))
    max_start = F.size("hashes") - width
    exploded = (
        texts.withColumn("hashes", hashes)
        .withColumn("width", F.explode(widths))
        .withColumn(
            "at", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
        )
    )
    # Tokens beyond the n-gram width are null, and xxhash64 ignores null inputs.
    token_hashes = (
        F.when(width > i, F.col("hashes")[start + i]) for i in range(rule.window)
    )
    return exploded.withColumns(
        {
            "template_hash": F.xxhash64(*token_hashes),
            "words": F.slice("words", start + 1, width),
        }
    ).drop("hashes")


def _normalize_words(words_col: str) -> Column:
    return F.lower(F.array_join(words_col, " "))


def _extract_benchmark_ngrams(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Extract n-grams from both the original and the lowercased text of each benchmark item."""
    case_variants = F.explode(
        F.array_distinct(F.array(text_or_empty(), F.lower(text_or_empty())))
    )
    items = (
        benchmark.select("item_id", case_variants.alias("text"))
        .select("item_id", tokenize_words(F.col("text")).alias("words"))
        .groupBy(F.xxhash64(_normalize_words("words")).alias("item"))
        .agg(F.min("item_id").alias("item_id"), F.collect_set("words").alias("words"))
        .withColumn("words", F.explode("words"))
        .withColumn("item_words", F.size("words"))
        .filter(F.col("item_words") >= min(rule.shortest_item, rule.window))
    )
    return (
        _extract_ngrams(items, F.array(F.least("item_words", F.lit(rule.window))), rule)
        .dropDuplicates(["item", "at", "template_hash"])
        .withColumn("template", to_template(F.col("words")))
        .withColumn(
            "fixed_words", F.size(F.filter("template", lambda token: ~is_slot(token)))
        )
        .withColumnsRenamed({"at": "item_at", "words": "originals"})
    )


def _match_ngrams(
    documents: DataFrame, benchmark_ngrams: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document n-grams that match a benchmark n-gram on ``template_hash``."""
    tokenized = documents.select(
        row_key().alias("key"), tokenize_words(text_or_empty()).alias("words")
    )
    widths = {
        rule.window,
        *(row.width for row in benchmark_ngrams.select("width").distinct().collect()),
    }
    return (
        _extract_ngrams(tokenized, F.lit(sorted(widths)), rule)
        .drop("width")
        .join(benchmark_ngrams, "template_hash")
        .withColumn(
            "verbatim", _normalize_words("words") == _normalize_words("originals")
        )
        .filter((F.col("fixed_words") >= rule.fixed_words) | F.col("verbatim"))
    )


def _aggregate_leaked_items(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Collect, per ``key``, the items whose consistent or verbatim matches meet the coverage threshold."""
    slots = F.arrays_zip(
        F.col("template").alias("kind"),
        F.transform("originals", F.lower).alias("original"),
        F.transform("words", F.lower).alias("value"),
    )
    covered_positions = F.sequence("item_at", F.col("item_at") + F.col("width") - 1)

    def collect_union(arrays: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(arrays)))

    # An alignment has at most one n-gram per item word, which bounds the collected lists.
    offset = F.col("at") - F.col("item_at")
    alignments = matches.groupBy("key", "item", "item_id", "item_words", offset).agg(
        collect_union(F.filter(slots, lambda slot: is_slot(slot.kind))).alias("slots"),
        collect_union(covered_positions).alias("covered"),
        collect_union(F.when(F.col("verbatim"), covered_positions)).alias("copied"),
    )
    accepted_positions = F.when(
        _is_consistent_substitution(F.col("slots")), F.col("covered")
    ).otherwise(F.col("copied"))
    min_matched_words = F.least("item_words", F.lit(rule.matched_words))
    verbatim_position = F.when(F.array_contains("copied", F.col("word")), F.col("word"))
    return (
        alignments.withColumn("word", F.explode(accepted_positions))
        .groupBy("key", "item", "item_id", "item_words")
        .agg(
            F.size(F.collect_set("word")).alias("matched"),
            F.size(F.collect_set(verbatim_position)).alias("copied"),
        )
        .filter(F.col("matched") >= min_matched_words)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched").alias("matched_words"),
            F.bool_or(F.col("copied") < min_matched_words).alias("reparameterised"),
        )
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that the distinct ``slots`` map each original to one value and no two names to the same one."""
    name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
    return (F.size(F.array_distinct(slots.original)) == F.size(slots)) & (
        F.size(F.array_distinct(name_slots.value)) == F.size(name_slots)
    )
