"""Sanitising personal data, with the words that would give it away, by SQL functions only.

The protected entities are the identifiers in the corpus. Masking one is not enough where another
word of the document points to it, such as a surname beside an address. After Sánchez and Batet
(2016), a term t discloses the share PMI(c; t) / IC(c) of an entity c, where

    IC(c) = -log p(c)        PMI(c; t) = log p(c, t) - log p(c) - log p(t)

and the probabilities are shares of all documents. A term that discloses too much is replaced by a
broader one if that is safe, and is otherwise removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.columns import (
    join_annotations,
    broadcast_if_small,
    let,
    row_key,
    text_or_empty,
)
from feedgauge.llm.identifiers import (
    find_identifiers,
    has_identifier,
    matches,
    with_offsets,
)
from feedgauge.parallel import get_target_parallelism
from feedgauge.sources.scratch import materialize

TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_ALPHANUMERIC_PATTERN}++"
_BLOCK_CHARS = 512
_EPSILON = 1e-9


def stem(term: Column) -> Column:
    """A broader term that needs no dictionary: the first two characters and a star."""
    return F.concat(F.left(term, F.lit(2)), F.lit("*"))


@dataclass(frozen=True)
class DisclosureRule:
    """A term must go if it discloses at least ``threshold`` of an entity that its document names.

    Term and entity co-occur wherever a document holds both. They must do so in at least
    ``contexts`` different whole texts, so that the copies of one document prove nothing.
    ``broader`` gives a term's generalisation, or null.
    """

    threshold: float = 0.9
    contexts: int = 2
    broader: Callable[[Column], Column] = stem


def redact_pii(
    documents: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """The documents with their ``spans`` of personal data and the ``sanitised`` text.

    Spans are in order of ``start``, with exclusive ``end`` in code points, ``kind`` and
    ``replacement``. Overlapping ones are masked together, as the first of them. A text without
    identifiers stays as it is, and so does a null or empty one. Every row is sanitised and counts
    in the statistics, also with a null or repeated id. An entity that every document names carries
    no information, so it is masked but takes no terms with it.
    """
    tasks = get_target_parallelism(documents.sparkSession)
    named = materialize(
        documents.filter(has_identifier(text_or_empty()))
        .groupBy(row_key().alias("key"), text_or_empty().alias("text"))
        .agg(F.count("*").alias("copies"))
        .repartition(tasks, "key")
    )
    mentions = materialize(find_identifiers(named))
    masks = mentions.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))
    revealing = materialize(find_disclosing_terms(documents, named, mentions, rule))
    terms = _find_term_spans(named, mentions, revealing)
    spans = _drop_nested_term_spans(masks.select(*terms.columns).union(terms))

    def rewritten(found: Column) -> dict[str, Column]:
        text = F.when(found.isNull(), F.col("text")).otherwise(
            _replace_spans(text_or_empty(), found.spans)
        )
        listed = F.transform(found.spans, lambda span: span.dropFields("reached"))
        return {"spans": F.coalesce(listed, F.array()), "sanitised": text}

    return join_annotations(documents, _group_spans_by_document(spans), rewritten)


def find_disclosing_terms(
    documents: DataFrame, named: DataFrame, mentions: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Each ``entity`` and ``term`` whose ``disclosure`` is too high, with the ``replacement``.

    ``named`` has the ``text`` and the number of ``copies`` of each ``key`` in ``mentions``.
    """
    total = documents.count()
    supported = F.col("contexts") >= rule.contexts
    contexts = F.count("*").alias("contexts")
    # One key stands for all documents with the same text.
    texts = materialize(
        named.groupBy(F.unhex(F.md5("text")))
        .agg(F.min("key").alias("key"), F.sum("copies").alias("copies"))
        .join(mentions.select("key", "entity").distinct(), "key")
        .select("entity", "key", "copies")
    )
    with_entity = broadcast_if_small(
        texts.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), contexts)
        .filter(supported)
        .drop("contexts")
    )
    naming = materialize(texts.join(with_entity, "entity"))
    with_term = materialize(
        documents.select(F.explode(_extract_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    # A commoner term stays under the threshold even if it is in every document of the entity.
    commonest = F.col("with_entity") * F.pow(
        total / F.col("with_entity"), 1 - rule.threshold
    )
    together = (
        named.join(naming, "key", "left_semi")
        .select("key", F.explode(_extract_terms(F.col("text"))).alias("term"))
        .join(with_term.filter(F.col("with_term") >= rule.contexts), "term")
        .join(naming, "key")
        .filter(F.col("with_term") <= commonest * (1 + _EPSILON))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), contexts)
        .filter(supported)
    )
    broader = rule.broader(F.col("term")).alias("broader")
    with_broader = with_term.groupBy(broader).agg(
        F.max("with_term").alias("with_broader")
    )

    def disclosure(both: Column, term: str) -> Column:
        information = F.log(total / F.col("with_entity"))
        return F.try_divide(F.log(both / F.col(term)) + information, information)

    # At worst a broader term is as rare as its commonest member and meets the entity everywhere.
    at_worst = disclosure(F.least("with_entity", "with_broader"), "with_broader")
    replacement = F.when(at_worst < rule.threshold, F.col("broader")).otherwise(
        REDACTION_MARKER
    )
    return (
        together.withColumn("disclosure", disclosure(F.col("together"), "with_term"))
        .filter(F.col("disclosure") >= rule.threshold)
        .select("*", broader)
        .join(with_broader, "broader", "left")
        .select("entity", "term", "disclosure", replacement.alias("replacement"))
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _find_term_spans(
    named: DataFrame, mentions: DataFrame, revealing: DataFrame
) -> DataFrame:
    """Every occurrence of a revealing term in a document that names its entity."""
    to_replace = materialize(
        named.select("key", F.explode(_extract_terms(F.col("text"))).alias("term"))
        .join(revealing, "term")
        .join(mentions, ["key", "entity"], "left_semi")
        .groupBy("key", "term")
        .agg(
            F.max_by("replacement", F.col("replacement") == REDACTION_MARKER).alias(
                "replacement"
            )
        )
    )
    words = named.join(to_replace, "key", "left_semi").select(
        "key", F.inline(matches(F.col("text"), _TERM_PATTERN, TERM_KIND))
    )
    located = with_offsets(words).withColumn("term", F.lower("value"))
    return located.join(to_replace, ["key", "term"]).select(
        "key", "start", "end", "kind", "replacement"
    )


def _drop_nested_term_spans(spans: DataFrame) -> DataFrame:
    """The spans without terms that are part of an identifier, whose mask already hides them."""
    is_identifier = F.col("kind") != TERM_KIND
    so_far = Window.partitionBy("key").orderBy("start")
    masked_to = F.max(F.when(is_identifier, F.col("end")).otherwise(0)).over(so_far)
    return (
        spans.withColumn("masked_to", masked_to)
        .filter(is_identifier | (F.col("end") > F.col("masked_to")))
        .drop("masked_to")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Per ``key``, its spans in order, each with the position ``reached`` by those before it."""
    earlier = (
        Window.partitionBy("key")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "end", "kind", "replacement", "reached")
    return (
        spans.withColumn("reached", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced. Finding a code point means counting from the start of a
    string, so the parts that stay are cut from short blocks."""

    def assemble(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(at / _BLOCK_CHARS).cast("int") for at in (start, end)
            )
            around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return around.substr(
                (start % _BLOCK_CHARS + 1).cast("int"), (end - start).cast("int")
            )

        def up_to(span: Column) -> Column:
            masked = F.concat(between(span.reached, span.start), span.replacement)
            return F.when(span.start >= span.reached, masked)

        rest = between(F.array_max(spans.end), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0), assemble
    )
