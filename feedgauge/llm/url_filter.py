"""URL filtering with explicit allow/block rules, falling back to a logistic regression.

The model uses hashed character n-grams of the host and path, and is trained on a small labelled
table. Inference uses only SQL functions and needs no shuffle unless the rules table is large.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.columns import broadcast_if_small, let
from feedgauge.sources.scratch import materialize, unique_name

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*+)([^?#]*+)"
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket. The size is fixed, so the weights are inlined in the query plan."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # Parse a single JSON literal, because a list literal costs one JVM call per weight.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Match the bucket assignment of HashingTF.
        buckets = F.transform(
            _hash_ngrams(host, path),
            lambda ngram: F.pmod(F.hash(ngram), len(self.weights)),
        )

        def margin(active_buckets: Column) -> Column:
            total = F.aggregate(
                active_buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.intercept + total / F.sqrt(
                F.greatest(F.size(active_buckets), F.lit(1))
            )

        return 1 / (1 + F.exp(-let(F.array_distinct(buckets), margin)))


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 1 << 16,
    reg_param: float = 1e-4,
    max_examples: int = 200_000,
) -> UrlModel:
    """Fit a model of the boolean ``blocked`` from ``url``, on up to ``max_examples`` rows.

    Rows with nulls are dropped, and the rest are deduplicated and sampled by hash. Unless both
    classes are present, the model blocks nothing.
    """
    url = F.col("url")
    examples = materialize(
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url", "label"))
        .limit(max_examples)
        .select(
            "label", _hash_ngrams(extract_host(url), extract_path(url)).alias("ngrams")
        )
    )
    if examples.select("label").distinct().count() < 2:
        return UrlModel((0.0,), float("-inf"))
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="buckets", numFeatures=num_buckets, binary=True
        ),
        Normalizer(inputCol="buckets", outputCol="features"),
        LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(examples).stages[-1]
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to each page.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest match wins; ties prefer block over allow, then the
    longer host. Rules with nulls are ignored. If no rule matches, a URL is blocked when its
    probability is at least ``threshold``. A null URL, or one without ``://``, has an empty host
    and path. Each row is classified independently.
    """
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    rules_by_host = broadcast_if_small(_group_rules_by_host(rules))
    # Join once per rule host depth (number of DNS labels), so pages never need re-aggregating.
    depths = [
        row.labels for row in rules_by_host.select("labels").distinct().collect()
    ] or [1]
    temp_cols = [unique_name("rules") for _ in depths]
    for depth, name in zip(depths, temp_cols):
        depth_rules = rules_by_host.filter(F.col("labels") == depth).select(
            F.struct("*").alias(name)
        )
        pages = pages.join(
            depth_rules,
            F.substring_index(host, ".", -depth) == F.col(name).host,
            "left",
        )
    candidates = F.flatten(
        F.array_compact(F.array(*(F.col(name).rules for name in temp_cols)))
    )
    best_rule = F.array_max(
        F.filter(candidates, lambda rule: path.startswith(rule.path))
    )
    scored = pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": F.concat(best_rule.host, best_rule.path),
            "verdict": best_rule.verdict,
            "block_probability": model.block_probability(host, path),
        }
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict)).drop(
        *temp_cols
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash all character n-grams, using separate namespaces for the host and the path."""

    def hash_part(namespace: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(namespace), ngram))

    parts = {"host": F.concat(F.lit("."), host, F.lit(".")), "path": F.lower(path)}
    return F.concat(
        *(hash_part(*part, size) for part in parts.items() for size in _NGRAM_SIZES)
    )


def _group_rules_by_host(rules: DataFrame) -> DataFrame:
    """Collect each host's rules into structs that sort by precedence."""
    host = F.translate("host", ascii_uppercase, ascii_lowercase).alias("host")
    length = F.length(F.concat("host", "path")).alias("length")
    rule = F.struct(
        length, "verdict", F.length("host").alias("host_length"), "host", "path"
    )
    return (
        rules.select(host, "path", "verdict")
        .dropna()
        .groupBy("host", F.size(F.split("host", r"\.")).alias("labels"))
        .agg(F.collect_set(rule).alias("rules"))
    )
