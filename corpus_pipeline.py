"""Turn a table of documents into a training mix.

Each stage works on what the one before it kept, written as Parquet in between.
A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.llm import decontamination, exact_dedup, language_id, mixing, simhash
from sylvan.llm.rows import stored
from sylvan.sources.workspace import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; null and empty texts go."""
    return language_id.keep_recognised(docs, language_id.learn_contexts(docs))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text; null and empty texts count as the same."""
    return exact_dedup.drop_copies(docs, exact_dedup.open_index(spark, f"{new_run_dir(spark, 'digest_index')}/index"))


def one_of_each_near_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; texts without words form one, with fingerprint zero."""
    return simhash.drop_near_copies(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none and stay."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source to its target, in the mix's order, with the words taken from each.

    Null and empty texts have no words to take and go.
    """
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_languages),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_each_near_group),
    ("decontamination", without_test_items),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), folder, name)
    return STAGES[-1][1](spark, docs, sf_dir)
