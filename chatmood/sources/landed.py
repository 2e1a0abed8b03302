"""Readers and writers of landed raw data: API pages, the chat topic, the
result store and plain-text log folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.sources.tables import CHAT_PAGES_SCHEMA

# A chat-list API response as landed JSON: the page token and its items.
API_PAGE_JSON_SCHEMA = (
    "nextPageToken STRING, pollingIntervalMillis BIGINT, "
    + CHAT_PAGES_SCHEMA[CHAT_PAGES_SCHEMA.index("items ARRAY"):]
)


def read_api_pages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed chat-list responses (one JSON object per line) with their file."""
    reader = spark.readStream if streaming else spark.read
    pages = reader.schema(API_PAGE_JSON_SCHEMA).json(path)
    return pages.withColumn("source_file", F.col("_metadata.file_path"))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per item of each page, numbered from 1; no items, no rows."""
    return pages.select("*", F.posexplode("items").alias("_pos", "item")) \
        .withColumn("item_no", (F.col("_pos") + 1).cast("int")).drop("_pos", "items")


def write_chat_stream(records: DataFrame, path: str | None = None, kafka: dict | None = None,
                      checkpoint: str | None = None):
    """Publish chat records as keyless UTF-8 JSON objects: to a Kafka topic
    when ``kafka`` options are given (all acknowledgements), else as text
    files. Works for batch and streaming DataFrames."""
    value = F.to_json(F.struct(*[c for c in ("author", "message", "published_at", "video_id")
                                 if c in records.columns])).alias("value")
    out = records.select(value)
    if records.isStreaming:
        w = out.writeStream.option("checkpointLocation", checkpoint)
        if kafka:
            return w.format("kafka").options(**{"kafka.acks": "all", **kafka}).start()
        return w.format("text").option("path", path).start()
    if kafka:
        return out.write.format("kafka").options(**{"kafka.acks": "all", **kafka}).save()
    return out.write.mode("append").text(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """A kept result store, as the batch or the streaming enrichment wrote it."""
    return spark.read.parquet(path)


def read_log_folder(spark: SparkSession, path: str, glob: str = "*.log") -> DataFrame:
    """Every line of the matching text files as (file, line_no, line).

    Line numbers come without a window over a whole file: each split of a
    file is read in order by one task, so a line's number is its position
    inside its split plus the line counts of the file's earlier splits.
    Those counts are one row per split, so only they are ordered by a
    window.
    """
    lines = (spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_id"),
                     F.regexp_replace("value", "\r$", "").alias("line")))
    blocks = lines.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_id").alias("_first"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (lines.join(blocks, ["file", "_block"])
            .select("file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
                    "line"))
