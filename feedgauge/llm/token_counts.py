"""An exact histogram of token lengths, and statistics derived from its suffix sums.

The corpus is tokenized once and only the counts per length are shuffled. Totals, quantiles and
truncation statistics for any context limit are then computed from the histogram alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedgauge.llm.encoding import encode_documents, read_tokenizer
from feedgauge.sources.scratch import materialize

_LENGTHS_PER_BAND = 64


def compute_length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct token length ``n_tokens``, using the given tokenizer file.

    - ``documents``: the number of rows with that length.
    - ``longer_documents``, ``longer_tokens``: the suffix sums over all greater lengths.
    - ``truncated_tokens``: the total token count if every document is truncated to that length.
    - ``share_fitting``: the fraction of documents of at most that length.
    - ``total_documents``, ``total_tokens``: the corpus totals.

    Null and empty texts have length 0. Rows are not deduplicated, and only ``text`` is read.
    """
    lengths = encode_documents(
        documents.select("text"), read_tokenizer(tokenizer_path), with_ids=False
    )
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    counts = counts.withColumns(
        {
            "tokens": F.col("n_tokens") * F.col("documents"),
            "band": F.floor(F.col("n_tokens") / _LENGTHS_PER_BAND),
        }
    )
    sum_cols = ("documents", "tokens")
    band_window = Window.orderBy(F.desc("band"))
    bands = counts.groupBy("band").agg(*(F.sum(name).alias(name) for name in sum_cols))
    bands = bands.select(
        "band",
        *(
            _exclusive_cumsum(name, band_window).alias(f"above_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
            for name in sum_cols
        ),
    )
    length_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    suffix_sums = {
        f"longer_{name}": F.col(f"above_{name}")
        + _exclusive_cumsum(name, length_window)
        for name in sum_cols
    }
    cumulative_count = F.col("total_documents") - F.col("longer_documents")
    return (
        counts.join(bands, "band")
        .withColumns(suffix_sums)
        .select(
            "n_tokens",
            "documents",
            *suffix_sums,
            _tokens_after_truncation(F.col("n_tokens")).alias("truncated_tokens"),
            (cumulative_count / F.col("total_documents")).alias("share_fitting"),
            "total_documents",
            "total_tokens",
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` covering that fraction of the documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter(F.col("share_fitting") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return, per ``context_limit``, the number of documents that exceed it (``cut_documents``)
    and the total token count after truncation (``truncated_tokens``)."""
    limit = F.col("context_limit")
    limits_array = F.lit(list(limits)).cast("array<long>")
    exploded = histogram.withColumn("context_limit", F.explode(limits_array))

    def total_above_limit(name: str) -> Column:
        suffix_sum = F.when(F.col("n_tokens") <= limit, F.col(f"longer_{name}"))
        return F.min(F.coalesce(suffix_sum, f"total_{name}")).alias(f"longer_{name}")

    return (
        exploded.groupBy("context_limit", "total_tokens")
        .agg(total_above_limit("documents"), total_above_limit("tokens"))
        .select(
            "context_limit",
            F.col("longer_documents").alias("cut_documents"),
            _tokens_after_truncation(limit).alias("truncated_tokens"),
        )
    )


def _exclusive_cumsum(name: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _tokens_after_truncation(limit: Column) -> Column:
    return (
        F.col("total_tokens")
        - F.col("longer_tokens")
        + limit * F.col("longer_documents")
    )
