"""Test the detection of license notices embedded in synthetic text."""

from __future__ import annotations

from feedgauge.llm.license_templates import LICENSE_NOTICES
from feedgauge.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, generate_text

MIT = "Released under the MIT License."


def test_identifies_every_template_at_any_offset(spark):
    cases = [
        (name, f"{generate_text(offset, offset)}\n{notice}\n{generate_text(70, 1)}")
        for name, notices in LICENSE_NOTICES.items()
        for notice in notices
        for offset in range(0, 130, 9)
    ]
    results = scan_licenses(
        make_corpus_df(spark, enumerate(text for _, text in cases))
    ).collect()
    assert len(results) == len(cases)
    for row in results:
        detected = [
            (notice.license, notice.missing, notice.added) for notice in row.notices
        ]
        assert detected == [(cases[row.doc_id][0], [], [])], row.text
        assert row.notices[0].saved_bytes > 0


def test_reports_wording_differences_and_rejects_mismatches(spark):
    texts = [
        "one two LICENSED under the GNU General Public Licence -- version 3",
        "Licensed only under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 7.",
        "Licensed under CC BY-NC-SA 4.0.",
        "My driving license was released under a bridge.",
        f"{MIT} All rights reserved. {MIT}",
    ]
    results = (
        scan_licenses(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    detected = [
        [(*notice[:3], notice.missing, notice.added) for notice in row.notices]
        for row in results
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert detected == [
        [(2, 11, "GPL-3.0", ["license"], ["licence"])],
        [(0, 10, "GPL-3.0", [], ["only"])],
        [],
        [],
        [],
        [
            (0, 5, "MIT", [], []),
            (5, 8, all_rights_reserved, [], []),
            (8, 13, "MIT", [], []),
        ],
    ]


def test_edge_case_rows_and_empty_table(spark):
    licensed_rows = [(None, MIT), (9008, MIT), (9008, MIT), (1, f"{LONG_TEXT} {MIT}")]
    result_df = scan_licenses(
        make_corpus_df(spark, EDGE_CASE_ROWS + licensed_rows)
    ).select("doc_id", "licenses", "key")
    expected = [
        (row[0], ["MIT"] * (row in licensed_rows), "own key")
        for row in EDGE_CASE_ROWS + licensed_rows
    ]
    assert_same_rows(result_df, expected)
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
