"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's persisted output
and ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve
the input schema, including extra columns. Null and empty texts pass every filter and are packed as
a single end token. The second stage also removes duplicate rows. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.decontamination import drop_contaminated
from feedgauge.llm.jaccard_join import drop_near_duplicates
from feedgauge.llm.packing import pack_documents
from feedgauge.llm.pii import redact_pii
from feedgauge.llm.queries import read_table, read_training_labels
from feedgauge.llm.toxicity import drop_toxic, fit_toxicity
from feedgauge.session import session_builder
from feedgauge.sources import files
from feedgauge.sources.scratch import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (0.8 Jaccard threshold, 5-word shingles)."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, updating ``n_chars`` for modified texts."""
    redacted_df = redact_pii(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    redacted_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    output_row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    return redacted_df.select(output_row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences stratified by source; return the chunks with token ids."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("pii", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs are written under ``output``, by default a new directory in
    ``spark.checkpoint.dir``. Rerunning with the same ``output`` resumes an interrupted run after
    its last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Each attempt writes to its own directory, so partial output is never read.
        num_attempts = len(files.list_names(spark, f"{output}/{name}"))
        path = f"{output}/{name}/attempt_{num_attempts}"
        if not files.exists(spark, f"{path}/_FINISHED"):
            path = f"{output}/{name}/attempt_{num_attempts + 1}"
            stage(spark, docs, sf_dir).write.parquet(path)
            files.touch(spark, f"{path}/_FINISHED")
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    arguments = parser.parse_args()
    run(
        session_builder("corpus_pipeline").getOrCreate(),
        arguments.data,
        arguments.output,
    )
