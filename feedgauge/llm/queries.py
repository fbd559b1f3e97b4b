"""Predefined corpus queries over a folder of ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.decontamination import detect_contamination
from feedgauge.llm.identifiers import IDENTIFIER_TYPES
from feedgauge.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from feedgauge.llm.licenses import scan_licenses
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.pii import TERM_KIND, redact_pii
from feedgauge.llm.repeats import remove_duplicate_substrings
from feedgauge.llm.token_counts import compute_length_histogram
from feedgauge.llm.toxicity import fit_toxicity, score_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(4, 85)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with substituted values."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "item_ids", "matched_words", "reparameterised"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's declared licenses and how its notices differ from the standard text."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "licenses", "notices")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document counts and a text hash."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document identifier counts, spans, and hashes of identifier spans and output text."""
    kinds = [identifier.kind for identifier in IDENTIFIER_TYPES]
    return redact_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(kinds), 256).alias("base_sha256"),
        _format_spans([*kinds, TERM_KIND]).alias("spans"),
        F.sha2(F.coalesce("sanitised", F.lit("")), 256).alias("sanitised_sha256"),
    )


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences that preserve the source mixture."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, folder))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with the totals retained if each length were the limit."""
    return compute_length_histogram(read_table(spark, folder, "documents"))


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span.kind == kind)


def _format_spans(kinds: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end``, in ``kinds`` order and then by start."""
    spans = F.concat(*map(_filter_spans_by_kind, kinds))
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted_spans, ",")
