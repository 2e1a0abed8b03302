"""The corpus pipeline: from raw documents to a training mix.

STAGES lists the steps in order. Each takes the documents that the step
before it kept, and all but the last return documents with the same columns.
Every step's result is written as Parquet and read again, so a lost executor
never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatmood.llm import decontaminate, language_id, mixing, pii, queries, simhash
from chatmood.session import fresh_path


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    predictor = language_id.language_predictor(docs)
    return language_id.keep_clear_language(docs, predictor)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every text."""
    return pii.mask_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", clear_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
