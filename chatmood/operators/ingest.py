"""Ingest of landed chat-list pages: the producer's shaping, as Spark jobs.

A page's items stay an array until the capture limits are applied: each
page's count of valid records is computed with array functions on the page
row itself, the limits are decided on one row per page, and only the pages
that are taken are exploded into items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.functions.text import is_blank
from chatmood.functions.time import localize_time, parse_instant, seconds_between

MAX_MESSAGES = 5000
MAX_SECONDS = 3600


def _candidate(item: Column) -> Column:
    return item["snippet"]["textMessageDetails"].isNotNull()


def item_reject_reason(item: Column) -> Column:
    """Why a text event cannot be published, or null when it is valid."""
    author = item["authorDetails"]["displayName"]
    message = item["snippet"]["textMessageDetails"]["messageText"]
    published = item["snippet"]["publishedAt"]
    return (F.when(is_blank(author), F.lit("blank_author"))
            .when(is_blank(message), F.lit("blank_message"))
            .when(is_blank(published), F.lit("blank_published_at"))
            .when(parse_instant(published).isNull(), F.lit("bad_timestamp")))


def page_event_mix(pages: DataFrame) -> DataFrame:
    """Per video: pages, empty pages, items, text items, other events and
    re-polled repeats (items minus distinct item ids)."""
    per_page = pages.select(
        "video_id",
        F.coalesce(F.size("items"), F.lit(0)).alias("_n"),
        F.when(F.col("items").isNull() | (F.size("items") == 0), 1).otherwise(0).alias("_empty"),
        F.size(F.filter(F.coalesce("items", F.array()), _candidate)).alias("_text"),
        F.size(F.filter(F.coalesce("items", F.array()),
                        lambda i: i["snippet"]["type"] != "textMessageEvent")).alias("_other"))
    agg = per_page.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("_empty").alias("empty_pages"),
        F.sum("_n").alias("items"), F.sum("_text").alias("text_items"),
        F.sum("_other").alias("other_events"))
    ids = (pages.select("video_id", F.explode("items.id").alias("_id"))
           .groupBy("video_id").agg(F.count_distinct("_id").alias("_ids")))
    return (agg.join(ids, "video_id", "left")
            .select("video_id", "pages", "empty_pages", "items", "text_items", "other_events",
                    (F.col("items") - F.coalesce("_ids", F.lit(0))).alias("repeated_items")))


def taken_pages(pages: DataFrame, max_messages: int = MAX_MESSAGES,
                max_seconds: int = MAX_SECONDS) -> DataFrame:
    """Pages each capture takes, in page order, while earlier valid records
    stay below ``max_messages`` and the page is polled under ``max_seconds``
    after the video's first page. The last taken page may overshoot.

    The time limit is settled by an aggregate (the first page past it ends
    the capture); only pages before that go through the per-video running
    count, so the window sees at most one hour of a video's pages.
    """
    items = F.coalesce(F.col("items"), F.array())
    counted = pages.select(
        "poll_id", "video_id", "page_no", "polled_at", "items",
        F.size(F.filter(items, lambda i: _candidate(i) & item_reject_reason(i).isNull())).alias("_valid"))
    first = counted.groupBy("video_id").agg(F.min(F.struct("page_no", "polled_at")).alias("_f"))
    timed = counted.join(first, "video_id").withColumn(
        "_late", seconds_between(F.col("_f.polled_at"), F.col("polled_at")) >= max_seconds)
    stop = timed.filter("_late").groupBy("video_id").agg(F.min("page_no").alias("_stop"))
    within = (timed.join(stop, "video_id", "left")
              .filter(F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))))
    w = Window.partitionBy("video_id").orderBy("page_no")
    before = F.coalesce(F.sum("_valid").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return within.withColumn("_before", before).filter(F.col("_before") < max_messages) \
        .select("poll_id", "video_id", "page_no", "polled_at", "items")


def page_candidates(taken: DataFrame) -> DataFrame:
    """Text events of the taken pages, in item order, with a reject reason."""
    ex = taken.select("poll_id", "video_id", F.posexplode("items").alias("_pos", "_it"))
    it = F.col("_it")
    cand = ex.filter(_candidate(it))
    return cand.select(
        "poll_id", (F.col("_pos") + 1).cast("int").alias("item_no"), "video_id",
        it["id"].alias("item_id"), it["authorDetails"]["displayName"].alias("author"),
        it["snippet"]["textMessageDetails"]["messageText"].alias("message"),
        localize_time(parse_instant(it["snippet"]["publishedAt"])).alias("published_at"),
        item_reject_reason(it).alias("reject_reason"))


def ingest_pages(pages: DataFrame) -> DataFrame:
    """Candidates of the taken pages (valid ones have a null reject reason)."""
    return page_candidates(taken_pages(pages))


def wire_records(valid: DataFrame) -> DataFrame:
    """Valid records as keyless UTF-8 JSON objects, ready for the topic."""
    return valid.select(F.to_json(F.struct("author", "message", "published_at", "video_id"))
                        .alias("value"))


def topic_records(valid: DataFrame) -> DataFrame:
    """Valid records as a topic lands them: a place in the topic, the append time and the JSON object."""
    return wire_records(valid).select(
        F.spark_partition_id().alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("broker_ts"), F.col("value").cast("binary").alias("value"))
