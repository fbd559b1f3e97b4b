"""Email addresses, IP addresses, card numbers and phone numbers in texts, by SQL functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.columns import let

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What Luhn's check counts for a doubled digit.
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@dataclass(frozen=True)
class IdentifierType:
    """A kind of identifier: a ``pattern`` whose matches all contain ``sign``, the test that a
    match must pass, and the spelling under which equal ones are the same entity."""

    kind: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]
    spelling: Callable[[Column], Column]


def _strip_separators(value: Column) -> Column:
    return F.translate(value, " ()+.-", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_card_number(value: Column) -> Column:
    def counted(digit: Column, at: Column) -> Column:
        return F.when(
            at % 2 == 1, F.lit(_LUHN_DOUBLED_DIGITS)[digit.cast("int")]
        ).otherwise(digit.cast("int"))

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), counted
    )
    passes = F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(_strip_separators(value)).between(16, 19) & passes


def _is_phone_number(value: Column) -> Column:
    return F.length(_strip_separators(value)).between(8, 15)


# Possessive repeats and look-behinds change no match here. They keep Java's matcher in linear time
# and off the stack on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    IdentifierType(
        "ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, F.lower
    ),
    IdentifierType(
        "card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _strip_separators
    ),
    IdentifierType(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _strip_separators
    ),
)


def has_identifier(text: Column) -> Column:
    """Whether a text holds any valid identifier."""
    found = F.lit(False)
    for kind in IDENTIFIER_TYPES:
        values = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        found |= text.contains(kind.sign) & F.exists(values, kind.is_valid)
    return F.when(text.rlike("[0-9@]"), found).otherwise(False)


def find_identifiers(texts: DataFrame) -> DataFrame:
    """The valid ones among each kind's leftmost, non-overlapping matches.

    ``texts`` has ``text`` and a unique ``key``. A result row has the other columns and ``kind``,
    ``start``, ``end`` and the ``entity``.
    """
    text = F.col("text")
    kind = F.col("kind")
    value = F.col("value")
    of_kinds = (
        F.when(text.contains(one.sign), matches(text, one.pattern, one.kind))
        for one in IDENTIFIER_TYPES
    )
    spellings = (
        F.when((kind == one.kind) & one.is_valid(value), one.spelling(value))
        for one in IDENTIFIER_TYPES
    )
    found = texts.select("*", F.inline(F.flatten(F.array_compact(F.array(*of_kinds)))))
    judged = found.withColumn(
        "entity", F.concat(kind, F.lit(":"), F.coalesce(*spellings))
    )
    return with_offsets(judged.drop("text", "value")).filter(
        F.col("entity").isNotNull()
    )


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern, each with its ``value`` and what ``with_offsets`` needs."""

    def describe(gaps: Column) -> Column:
        def match(value: Column, at: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                at.alias("number"),
                F.length(gaps[at]).alias("skipped"),
                F.length(value).alias("length"),
                value.alias("value"),
            )

        return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), match)

    return let(F.split(text, pattern), describe)


def with_offsets(found: DataFrame) -> DataFrame:
    """Give all ``matches`` of each ``key`` their ``start`` and exclusive ``end`` in code points."""
    so_far = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(F.col("skipped") + F.col("length")).over(so_far)
    located = found.withColumns({"start": end - F.col("length"), "end": end})
    return located.drop("number", "skipped", "length")
