"""Small test corpora. All texts, names and identifiers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu ßa".split()
# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = """
key member row size start end spans words at value weight count node ids score found kind term
""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = generate_text(1, rng.getrandbits(32))
    return " ".join(words)


LONG_TEXT = generate_text(120_000, seed=-7001)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "x"),
    (9005, "\x00\x00 😀 é 漢字    İ"),
    (9006, LONG_TEXT),
    (9007, "a" * 30_000),
    (None, generate_text(90, 7002)),
    (None, generate_text(90, 7003)),
    (None, None),
    (9008, generate_text(90, 7004)),
    (9008, generate_text(90, 7004)),
    (9008, generate_text(90, 7005)),
    (-(2**63), generate_text(20, 7006)),
]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, lang[, source]])`` rows, plus ``COLLIDING_COLUMNS``."""
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    extra_cols = {name: F.lit(f"own {name}") for name in COLLIDING_COLUMNS}
    return spark.createDataFrame(table).repartition(partitions).withColumns(extra_cols)
