"""Test identifier detection against Python regexes, and disclosure scores on a corpus small enough
to verify by hand. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import columns
from feedgauge.llm.identifiers import find_identifiers
from feedgauge.llm.pii import DisclosureRule, find_disclosing_terms, redact_pii
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

TEXT_FRAGMENTS = [
    *"@.-_+() 😀é\n",
    "a",
    "b.c",
    "x@y.z",
    "0",
    "7",
    "255",
    "256",
    "007",
    "1.2",
    ".3.4",
    "+1 ",
]
TEXT_FRAGMENTS += [
    "4111111111111111",
    "4111 1111-1111 1111",
    "(555) 010-0199",
    "10.0.0.1",
]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    )


def mask_spans(text: str | None, spans: list) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text


def test_identifiers_match_reference_regexes(spark, monkeypatch):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", -1)
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))))
        for n in range(1500)
    ]
    rows += [
        (None, "a@b.c_d@e.f"),
        (9008, "x@y.z"),
        (9008, "x@y.z"),
        (9008, "at 10.0.0.1"),
    ]
    rows += [
        (2001, f"{LONG_TEXT} x@y.z"),
        (2002, "1 " * 50_000),
        (2003, "a@b" + ".c" * 50_000),
    ]
    rows += [(2004, "é😀 x@y.z, " * 20_000), *EDGE_CASE_ROWS]
    results = redact_pii(make_corpus_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert {span.kind for row in results for span in row.spans} >= set(PII_PATTERNS)
    for row in results:
        assert [
            span[:3] for span in row.spans if span.kind in PII_PATTERNS
        ] == reference_spans(row.text)
        assert row.sanitised == mask_spans(row.text, row.spans)
        assert row.kind == "own kind"


def make_background_rows() -> list[tuple]:
    texts = [
        "Write to Zyxler at zk@example.org about the quorb garden",
        "zk@example.org is how Zyxler gets the quorb news",
        f"Zyxler said so. {generate_text(40, 1)} the address: ZK@example.org",
        "the office has 192.0.2.7 and onetime stands beside it",
        "the office has 192.0.2.7 and onetime stands beside it",
    ]
    return list(enumerate(texts + [f"the quiet garden news {n}" for n in range(195)]))


def test_disclosure_is_pmi_over_information_content(spark):
    documents_df = make_corpus_df(spark, make_background_rows())
    keyed_df = documents_df.select(
        F.col("doc_id").alias("key"), "text", F.lit(1).alias("copies")
    )
    mentions_df = find_identifiers(keyed_df)
    terms_df = find_disclosing_terms(
        documents_df, keyed_df, mentions_df, DisclosureRule(threshold=-9)
    )

    def expected_disclosure(joint_count: int, term_count: int) -> float:
        return math.log((joint_count / 200) / (3 / 200 * term_count / 200)) / -math.log(
            3 / 200
        )

    expected = {
        "zyxler": expected_disclosure(3, 3),
        "quorb": expected_disclosure(2, 2),
        "the": expected_disclosure(3, 200),
    }
    expected |= dict.fromkeys(["zk", "example", "org"], expected_disclosure(3, 3))
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        expected
    )


def test_disclosing_terms_are_generalised_if_safe_and_otherwise_redacted(spark):
    rows = make_background_rows()
    sanitised_by_id = dict(
        redact_pii(make_corpus_df(spark, rows)).select("doc_id", "sanitised").collect()
    )
    assert [sanitised_by_id[n] for n in range(4)] == [
        "Write to [REDACTED] at [EMAIL] about the qu* garden",
        "[EMAIL] is how [REDACTED] gets the qu* news",
        f"[REDACTED] said so. {generate_text(40, 1)} the address: [EMAIL]",
        "the office has [IP] and onetime stands beside it",
    ]
    assert all(sanitised_by_id[n] == text for n, text in rows[5:])


def sanitise_with_background_rows(spark, texts: list[str]) -> list:
    rows = enumerate(texts + [f"the quiet garden news {n}" for n in range(200)])
    return (
        redact_pii(make_corpus_df(spark, rows))
        .orderBy("doc_id")
        .collect()[: len(texts)]
    )


def test_redacts_disclosing_terms_anywhere_in_document(spark):
    # Synthetic letters with the name in the heading and the email address in the footer.
    bodies = [f"{'the quiet garden news ' * 30}{n}" for n in range(3)]
    letters = [f"Zyxler ZK: {body} zk@example.org" for body in bodies]
    for row, body in zip(
        sanitise_with_background_rows(spark, letters), bodies, strict=True
    ):
        assert row.sanitised == f"[REDACTED] [REDACTED]: {body} [EMAIL]"
        assert [span.kind for span in row.spans] == ["term", "term", "email"]


def test_signature_counts_once_per_distinct_text(spark):
    # A synthetic signature with the same long passage on both sides of the email address.
    passage = "the quiet garden news " * 6
    signed_texts = [f"{n} {passage}Zyxler zk@example.org {passage}" for n in range(30)]
    sanitised_texts = [
        row.sanitised for row in sanitise_with_background_rows(spark, signed_texts)
    ]
    assert sanitised_texts == [
        f"{n} {passage}[REDACTED] [EMAIL] {passage}" for n in range(30)
    ]
    duplicate_rows = sanitise_with_background_rows(spark, signed_texts[:1] * 30)
    assert {row.sanitised for row in duplicate_rows} == {
        f"0 {passage}Zyxler [EMAIL] {passage}"
    }


def test_empty_table(spark):
    assert redact_pii(make_corpus_df(spark, [])).collect() == []
