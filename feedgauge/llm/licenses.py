"""Detect license notices using conditional compression.

The more of a notice a text block contains, even reworded, the better the block compresses with that
notice as its Zstandard dictionary. Spark extracts candidate blocks around license keywords and
scores each distinct block once. The templates that save the most bytes are diffed against the block
word by word. The diff determines whether they match and is included in the output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.columns import join_annotations, let, row_key, text_or_empty
from feedgauge.llm.license_templates import (
    LICENSE_KEYWORD_PATTERN,
    DISTINGUISHING_WORDS,
    LICENSE_NOTICES,
)
from feedgauge.parallel import get_target_parallelism
from feedgauge.sources.scratch import materialize

_WORD_PATTERN = "[a-z0-9]+"
_COMPRESSION_LEVEL = 6
_MIN_SAVINGS_RATIO = 0.3
_MAX_TEMPLATE_CANDIDATES = 6
_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.string(),
        "first_word": pa.int32(),
        "end_word": pa.int32(),
        "license": pa.string(),
        "saved_bytes": pa.int32(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)
_MATCH_SCHEMA = (
    "block string, first_word int, end_word int, license string, saved_bytes int,"
    " missing array<string>, added array<string>"
)


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    tolerance: float = 0.25,
) -> DataFrame:
    """Annotate documents with their sorted ``licenses`` and the matching ``notices``.

    Each notice spans ``first_word`` to ``end_word`` (exclusive), where a word is a run of a-z and
    0-9. It includes the template's ``saved_bytes`` and the words ``missing`` from or ``added`` to
    the template. These differences may total at most a ``tolerance`` fraction of the template's
    words and must not include a number or distinguishing word.

    Matching ignores case and punctuation. Among overlapping matches, the one with the most aligned
    words is kept, with ties broken by license name. Every notice must contain a match for
    ``keyword_pattern``. Null and empty texts have no notices. Each row's result depends only on its
    text, regardless of its id.
    """
    templates = [
        (name, _words(text)) for name in sorted(notices) for text in notices[name]
    ]
    max_words = max(len(words) for _, words in templates)
    blocks_df = materialize(
        _extract_candidate_blocks(
            documents, keyword_pattern, int(max_words * (1 + tolerance)) + 1
        )
    )

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baseline_compressor = _build_compressor()
        compiled_templates = [
            _LicenseTemplate(name, words) for name, words in templates
        ]
        for batch in batches:
            matches = [
                match
                for block in batch["block"].tolist()
                for saved_bytes, template in _select_top_templates(
                    block.encode(), baseline_compressor, compiled_templates
                )
                for match in template.matches(block, saved_bytes, tolerance)
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_ARROW_SCHEMA)

    num_partitions = get_target_parallelism(documents.sparkSession)
    distinct_blocks_df = (
        blocks_df.select("block").distinct().repartition(num_partitions, "block")
    )
    matches_df = blocks_df.join(
        distinct_blocks_df.mapInArrow(match_blocks, _MATCH_SCHEMA), "block"
    ).withColumns(
        {
            name: F.col(name) + F.col("block_start")
            for name in ("first_word", "end_word")
        }
    )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        matched_notices = F.coalesce(annotation.notices, F.array())
        return {
            "licenses": F.array_sort(F.array_distinct(matched_notices.license)),
            "notices": matched_notices,
        }

    return join_annotations(
        documents, _select_best_matches(matches_df), build_output_columns
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _extract_candidate_blocks(
    documents: DataFrame, keyword_pattern: str, stride: int
) -> DataFrame:
    """Return the text blocks that contain a license keyword.

    Blocks overlap by half, so any ``stride`` consecutive words fall within a single block.
    """

    def split_into_blocks(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(stride)),
            lambda start: F.struct(
                start.alias("block_start"),
                F.array_join(F.slice(words, start + 1, 2 * stride), " ").alias("block"),
            ),
        )

    text = F.lower(text_or_empty())
    blocks = let(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), split_into_blocks)
    candidates_df = documents.filter(text.rlike(keyword_pattern)).select(
        row_key().alias("key"), blocks.alias("blocks")
    )
    return candidates_df.select(
        "key", F.inline(F.filter("blocks", lambda x: x.block.rlike(keyword_pattern)))
    )


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL, dict_data=zstd_dict)


class _LicenseTemplate:
    """A license notice, stored as both a compression dictionary and a list of words."""

    def __init__(self, license: str, words: list[str]) -> None:
        text = " ".join(words).encode()
        self.license = license
        self.words = words
        self.compressor = _build_compressor(b" %b " % text)
        self.most_saved = len(_build_compressor().compress(text)) - len(
            self.compressor.compress(text)
        )

    def matches(self, block: str, saved_bytes: int, tolerance: float) -> Iterator[dict]:
        """Yield each fuzzy match of the notice in a block, with its missing and added words."""
        words = block.split(" ")
        max_edits = int(tolerance * len(self.words))
        while True:
            seed = SequenceMatcher(None, self.words, words, False).find_longest_match()
            if seed.size * (max_edits + 1) < len(self.words) - max_edits:
                return
            context_start = max(seed.b - seed.a - max_edits, 0)
            context = words[
                context_start : seed.b - seed.a + len(self.words) + max_edits
            ]
            runs = SequenceMatcher(
                None, self.words, context, False
            ).get_matching_blocks()
            alignment = {
                run.a + k: context_start + run.b + k
                for run in runs
                for k in range(run.size)
            }
            start, end = min(alignment.values()), max(alignment.values()) + 1
            missing = [word for i, word in enumerate(self.words) if i not in alignment]
            added = [
                words[i]
                for i in sorted(set(range(start, end)) - set(alignment.values()))
            ]
            edits = missing + added
            if len(edits) <= max_edits and not any(map(_is_distinguishing_word, edits)):
                match = block, start, end, self.license, saved_bytes, missing, added
                yield dict(zip(_MATCH_ARROW_SCHEMA.names, match))
            words[seed.b : seed.b + seed.size] = [""] * seed.size


def _is_distinguishing_word(word: str) -> bool:
    return not word or word.isdigit() or word in DISTINGUISHING_WORDS


def _select_top_templates(
    block: bytes,
    baseline_compressor: zstandard.ZstdCompressor,
    templates: list[_LicenseTemplate],
) -> list[tuple[int, _LicenseTemplate]]:
    """Return (saved bytes, template) for the templates with the best relative compression gain."""
    baseline_size = len(baseline_compressor.compress(block))
    savings = [
        (baseline_size - len(template.compressor.compress(block)), template)
        for template in templates
    ]
    savings.sort(key=lambda entry: -entry[0] / max(entry[1].most_saved, 1))
    num_above_threshold = sum(
        saved_bytes >= _MIN_SAVINGS_RATIO * template.most_saved
        for saved_bytes, template in savings
    )
    return savings[: max(num_above_threshold, _MAX_TEMPLATE_CANDIDATES)]


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """For each ``key``, keep the best match from each group of overlapping matches."""
    position_window = Window.partitionBy("key").orderBy("first_word", "end_word")
    max_previous_end = F.max("end_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    alignment_score = (
        F.col("end_word")
        - F.col("first_word")
        - 2 * F.size("added")
        - F.size("missing")
    )
    sort_key = F.struct(
        -alignment_score, "license", -F.col("saved_bytes"), "first_word"
    )
    return (
        matches_df.withColumn("opens", F.col("first_word") >= max_previous_end)
        .withColumn("number", F.count_if("opens").over(position_window))
        .groupBy("key", "number")
        .agg(
            F.min_by(F.struct(*_MATCH_ARROW_SCHEMA.names[1:]), sort_key).alias("notice")
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("notice")).alias("notices"))
    )
