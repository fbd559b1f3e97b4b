"""Test URL rules against a Python reference and the model on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import columns
from feedgauge.llm.url_filter import fit_url_model, classify_urls
from tests.compare import assert_same_rows
from tests.llm.corpora import generate_text

LABELLED = "url string, blocked boolean"
RULE_COLUMNS = "host string, path string, verdict string"
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("org", "/en/1234567890", "allow"),
    ("a.example.com", "", "allow"),
    ("a.example.com", "", "block"),
    ("com", "/de/", "block"),
    ("com", "/de/", "block"),
]
HOSTS = [
    "org",
    "xorg",
    "Example.ORG",
    "a.example.org",
    "myexample.org",
    "b.a.example.com",
]
HOSTS += ["É.com", ""]
URL_SUFFIXES = [
    "",
    "/",
    "/es/x",
    "/ES/",
    "/en/12?a=/de/",
    "/en/1234567890",
    "/de/#x",
    "?/de/",
]
URL_SUFFIXES += ["/a\nb://c"]
URLS = [f"https://{host}{suffix}" for host, suffix in product(HOSTS, URL_SUFFIXES)]
URLS += [
    None,
    None,
    "",
    "example.org/es/",
    "://org/",
    "http://example.org/es/" + "x" * 100_000,
]


def reference_verdict(url: str | None) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
        for host_suffix, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(columns, "BROADCAST_BYTES", broadcast_bytes)
    pages_df = spark.createDataFrame(
        [(url, "own", "own") for url in URLS], ["url", "host", "rules"]
    )
    incomplete_rules = [(None, "/", "block"), ("org", None, "block")]
    rules_df = spark.createDataFrame(RULES + incomplete_rules, RULE_COLUMNS)
    untrained_model = fit_url_model(spark.createDataFrame([], LABELLED))
    classified_df = classify_urls(pages_df, rules_df, untrained_model).select(
        "host", "path", "rule", "verdict", "rules"
    )
    assert_same_rows(classified_df, [(*reference_verdict(url), "own") for url in URLS])
    assert classify_urls(pages_df.limit(0), rules_df, untrained_model).collect() == []


def test_model_learns_host_and_path_features(spark):
    def make_labelled_df(ids: range):
        templates = [
            "{}-casino.example/{}",
            "{}.example/pills/{}",
            "{}.example/news/{}",
            "{}.test/{}",
        ]
        rows = [
            (f"http://{templates[n % 4].format(generate_text(1, n), n)}", n % 4 < 2)
            for n in ids
        ]
        return spark.createDataFrame([*rows, (None, None)], LABELLED)

    model = fit_url_model(make_labelled_df(range(200)))
    classified_df = classify_urls(
        make_labelled_df(range(1000, 1200)),
        spark.createDataFrame([], RULE_COLUMNS),
        model,
    )
    is_correct = (F.col("verdict") == "block") == F.col("blocked")
    assert classified_df.select(F.avg(is_correct.cast("int"))).first()[0] >= 0.98
