"""Corpus preparation jobs over whole tables, each with a compact, comparable result.

Every function takes a session and the folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.llm import (chat_format, decontaminate, language_id, minhash_forest, mixing, phrase_index, pii, quality,
                          repeats, simhash, syncmers)
from chatmood.sources.tables import table_path

# Python operators receive texts in batches of at most this many rows, which bounds their memory.
ROWS_PER_BATCH = 500


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(table_path(folder, name))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def in_part(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document falls in one of several stable, equal parts by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text in a legal role order, one piece per turn."""
    return chat_format.format_conversations(read(spark, folder, "conversations"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    hits = decontaminate.benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    covered = decontaminate.covered_words(F.col("hits")).cast("long")
    return hits.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                       sha256(F.array_join("item_ids", ",")).alias("items_sha256"), (covered > 0).alias("contaminated"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier document already has."""
    cleaned = phrase_index.remove_repeated_phrases(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts per kind and all spans."""
    found = read(spark, folder, "documents").select("doc_id", pii.personal_data("text").alias("spans"))

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of((k,))).cast("long").alias(f"n_{k}") for k in pii.ALWAYS_KEPT],
        sha256(pii.joined_spans(of(pii.ALWAYS_KEPT))).alias("base_sha256"),
        pii.joined_spans(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = in_part("doc_id", 3, 1)
    predict = language_id.language_predictor(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the strings of 50 bytes that an earlier document already has."""
    cleaned = repeats.remove_repeated_bytes(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    prints = syncmers.edited_fingerprints(read(spark, folder, "documents"))
    return prints.select("doc_id", "n_chars", sha256(F.col("edited_text")).alias("edited_sha256"),
                         syncmers.printed("anchors").alias("fingerprint"),
                         syncmers.printed("edited_anchors").alias("edited_fingerprint"),
                         "near_edited", "near_next")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels").select("doc_id", "quality")
    held_out = in_part("doc_id", 4, 2)
    score = quality.quality_scorer(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.GOOD_SCORE).cast("int")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = simhash.simhash_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with similar word shingles that each document belongs to, and which one of it stays."""
    groups = minhash_forest.minhash_groups(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
