"""Named queries that run Structured Streaming jobs to completion, and the
batch ingest of landed chat pages.

Each stream starts over the landed table with an ``availableNow`` trigger
(the tail uses the two-second processing-time trigger), drains, and the
query returns the table the stream maintains. Checkpoints and outputs live
under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.functions.time import parse_instant, seconds_between
from chatmood.operators import decode as D
from chatmood.operators import ingest as IG
from chatmood.operators import logs as LG
from chatmood.operators import metadata as MD
from chatmood.operators.reports import label_counts
from chatmood.plans import inputs as I
from chatmood.plans.enrichment import BLANK_CLASS_SQL, DECODED_RECORDS_SQL, VALID_RECORDS_SQL
from chatmood.session import apply_defaults, fresh_path
from chatmood.sources.tables import table_path
from chatmood.streaming import jobs as J
from chatmood.streaming.silence import close_streams, read_ends, silent_polls


def _fresh(spark: SparkSession, name: str) -> str:
    apply_defaults(spark)
    return fresh_path(spark, name)


def run_enrichment(spark: SparkSession, folder: str, max_files_per_trigger: int = J.FILES_PER_TRIGGER,
                   dedup_keys: tuple = ("message",)) -> dict:
    """Run the enrichment stream over a folder of landed chat files and
    return the paths of its store, audit, quarantine and checkpoint."""
    wire = J.read_chat_stream(spark, table_path(folder, "chat_wire"), max_files_per_trigger)
    return enrich_topic(spark, wire, I.lexicon(spark, folder), dedup_keys)


def enrich_topic(spark: SparkSession, wire: DataFrame, lexicon: DataFrame, dedup_keys: tuple,
                 with_tail: bool = False) -> dict:
    """Enrich a stream of chat records until it is drained, on request with a tail running beside the writer."""
    base = _fresh(spark, "enrich-stream")
    paths = {k: os.path.join(base, k) for k in ("store", "audit", "quarantine", "checkpoint", "tail")}
    tail = J.start_tail(spark, paths["store"], lexicon, paths["tail"], base + "/tail-checkpoint") if with_tail else None
    try:
        J.start_enrichment(spark, wire, lexicon, paths["store"], paths["audit"], paths["quarantine"],
                           paths["checkpoint"], dedup_keys=dedup_keys).awaitTermination()
        if tail:
            tail.processAllAvailable()
    finally:
        if tail:
            tail.stop()
    return paths


def enrich_chat_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming enrichment's result table: one row per distinct valid text."""
    return J.read_store(spark, run_enrichment(spark, folder)["store"], I.lexicon(spark, folder))


def enrich_chat_stream_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming enrichment of a multi-video deployment: one row per
    (video, text) for the life of the checkpoint."""
    store = run_enrichment(spark, folder, dedup_keys=("video_id", "message"))["store"]
    return J.read_store(spark, store, I.lexicon(spark, folder))


def stream_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment stream's batch log as a table: per micro-batch, its
    commit time and up to 20 stored rows with their four labels."""
    return J.read_audit(spark, run_enrichment(spark, folder)["audit"]).select(
        "batch_id", "committed_at", "rows")


def compact_enriched_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming enrichment, then rewrite its per-batch store by
    event date for pruned history scans; returns the compacted table."""
    from chatmood.operators.store import compact_by_date
    store = run_enrichment(spark, folder)["store"]
    return spark.read.parquet(compact_by_date(spark, store, store + "-by-date"))


def live_tail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tail the result store every two seconds, while it is written, into a
    delivery table; the deliveries, with repeats removed, are exactly the
    stored rows."""
    wire = J.read_chat_stream(spark, table_path(folder, "chat_wire"))
    paths = enrich_topic(spark, wire, I.lexicon(spark, folder), ("message",), with_tail=True)
    return spark.read.parquet(paths["tail"]).distinct()


def stream_commit_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: time from a message's publication to the commit of the
    micro-batch that stored it, by the stream's own batch log.

    Rows are summed per video and batch first, so the join with the log
    moves one row per pair of them.
    """
    paths = run_enrichment(spark, folder, dedup_keys=("video_id", "message"))
    per_batch = (J.read_store(spark, paths["store"], I.lexicon(spark, folder)).groupBy("video_id", "batch_id")
                 .agg(F.count("*").alias("n"), F.min("event_time").alias("oldest"),
                      F.avg(F.unix_micros("event_time") / 1e6).alias("published")))
    log = J.read_audit(spark, paths["audit"]).select("batch_id", "committed_at")
    latency = F.unix_micros("committed_at") / 1e6 - F.col("published")
    return (per_batch.join(log, "batch_id").groupBy("video_id")
            .agg(F.sum("n").alias("stored"), F.count("*").alias("batches"), F.min("committed_at").alias("first_commit"),
                 F.max("committed_at").alias("last_commit"),
                 (F.sum(latency * F.col("n")) / F.sum("n")).alias("mean_latency_s"),
                 F.max(seconds_between("oldest", "committed_at")).alias("max_latency_s")))


def capture_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """The whole service on landed API responses: the pages of live chats are
    captured and published, and the topic is enriched as a stream and stored
    once per (video, text) while a tail delivers the stored rows."""
    live = MD.resolve_live_chats(I.table(spark, folder, "video_polls")).filter("capturable")
    pages = I.table(spark, folder, "chat_pages").join(live, ["video_id", "live_chat_id"], "left_semi")
    topic = capture_pages(spark, pages) + "/topic"
    lexicon = I.lexicon(spark, folder)
    paths = enrich_topic(spark, J.read_chat_stream(spark, topic), lexicon, ("video_id", "message"), with_tail=True)
    return J.read_store(spark, paths["store"], lexicon).select(
        "video_id", "message", "author", "published_at", "valence_sentiment", "polarity_sentiment", "sentiment_match",
        "final_sentiment")


def replay_logged_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: chat recovered from producer logs, published again and
    enriched as a stream, with its rejected and stored rows and their labels."""
    base = _fresh(spark, "replay")
    recovered = LG.recover_dataset(I.table(spark, folder, "log_lines"))
    reason = D.reject_reason(F.col("author"), F.col("message"), F.col("published_at"), parse_instant(F.col("published_at")))
    recovered.withColumn("reject_reason", reason).write.parquet(base + "/recovered")
    recovered = spark.read.parquet(base + "/recovered")
    D.rejected_records(recovered).write.parquet(base + "/quarantine")
    IG.topic_records(D.valid_records(recovered)).write.parquet(base + "/topic")
    lexicon = I.lexicon(spark, folder)
    store = enrich_topic(spark, J.read_chat_stream(spark, base + "/topic"), lexicon, ("video_id", "message"))["store"]
    stored = J.read_store(spark, store, lexicon).groupBy("video_id").agg(F.count("*").alias("stored"), *label_counts())
    sent = recovered.groupBy("video_id").agg(F.count("*").alias("recovered"), F.count("reject_reason").alias("rejected"))
    return sent.join(stored, "video_id", "left").na.fill(0).select(
        "video_id", "recovered", "rejected", "stored", *L.LABELS)


def stream_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running final-label counts over the stored rows as they stream in."""
    store = run_enrichment(spark, folder)["store"]
    schema = J.read_store(spark, store, I.lexicon(spark, folder)).schema
    out = _fresh(spark, "sentiment-counts")
    agg = J.sentiment_count_stream(J.read_store_stream(spark, store, schema))
    J.start_complete_aggregate(agg, out, out + "-checkpoint").awaitTermination()
    return J.three_labels(J.read_complete(agg, out), spark)


def stream_chat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-video, per-minute chat counts from the landed stream."""
    return counted(spark, "chat-rate", J.chat_minutes(J.read_chat_stream(spark, table_path(folder, "chat_wire"))))


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rejected records per reason."""
    return counted(spark, "rejects", J.rejections(J.read_chat_stream(spark, table_path(folder, "chat_wire"))))


def counted(spark: SparkSession, name: str, records: DataFrame) -> DataFrame:
    """Drain a stream of records into a table of their counts."""
    out = _fresh(spark, name)
    J.start_counts(records, out, out + "-checkpoint").awaitTermination()
    return J.read_counts(records, out)


def latest_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """The live gauge: each video's latest viewer count, kept by a
    streaming aggregate over polls as they land."""
    out = _fresh(spark, "latest-viewers")
    agg = J.latest_viewer_stream(J.read_poll_stream(spark, table_path(folder, "video_polls")))
    J.start_complete_aggregate(agg, out, out + "-checkpoint").awaitTermination()
    return J.read_complete(agg, out).select("video_id", "polled_at", "viewers", "poll_id")


def stream_dedup_within(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records with repeats of a text per video dropped only within a
    ten-minute event-time horizon."""
    out = _fresh(spark, "dedup-within")
    kept = J.dedup_within(J.read_chat_stream(spark, table_path(folder, "chat_wire")))
    J.start_query(kept.writeStream.format("parquet").option("path", out), out + "-checkpoint", None).awaitTermination()
    return spark.read.schema(kept.schema).parquet(out)


def stream_silent_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Polls of live, watched videos whose chat had not reached the topic for a minute.

    The streams are drained, then closed, so that their last polls are judged, too.
    A watermark takes effect one batch after the rows that raise it, so they are closed twice.
    """
    out = _fresh(spark, "silent")
    for closing in (False, True, True):
        silent = silent_polls(J.read_poll_stream(spark, table_path(folder, "video_polls")),
                              J.read_chat_stream(spark, table_path(folder, "chat_wire")), read_ends(spark, out + "-ends"))
        if closing:
            close_streams(spark, out + "-ends")
        J.start_query(silent.writeStream.format("parquet").option("path", out), out + "-checkpoint", None).awaitTermination()
    # Replayed polls are reported again.
    return spark.read.schema(silent.schema).parquet(out).distinct()


def ingest_chat_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Validated, localized chat records from landed pages within the
    capture limits. Rejects go to a quarantine table, valid records are
    published as keyless JSON and a per-video report is written."""
    base = capture_pages(spark, I.table(spark, folder, "chat_pages"))
    return D.valid_records(spark.read.parquet(base + "/candidates")).drop("reject_reason")


def capture_pages(spark: SparkSession, pages: DataFrame) -> str:
    """Capture landed pages; returns the folder with the candidates, quarantine, topic and report."""
    base = _fresh(spark, "ingest")
    IG.ingest_pages(pages).write.mode("overwrite").parquet(base + "/candidates")
    cand = spark.read.parquet(base + "/candidates")
    cand.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(base + "/quarantine")
    valid = cand.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    IG.topic_records(valid).write.mode("overwrite").parquet(base + "/topic")
    valid.groupBy("video_id").agg(F.count(F.lit(1)).alias("published")) \
        .write.mode("overwrite").parquet(base + "/report")
    return base


def page_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    return IG.page_event_mix(I.table(spark, folder, "chat_pages"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

PAGE_EVENT_MIX_SQL = """
WITH items AS (SELECT video_id, unnest(items) AS it FROM chat_pages)
SELECT p.video_id, pages, empty_pages, items, text_items, other_events,
       items - coalesce(ids, 0) AS repeated_items
FROM (SELECT video_id, count(*) AS pages,
             count(*) FILTER (WHERE items IS NULL OR len(items) = 0) AS empty_pages,
             sum(coalesce(len(items), 0)) AS items,
             sum(coalesce(len(list_filter(items, lambda x: x.snippet.textMessageDetails IS NOT NULL)), 0)) AS text_items,
             sum(coalesce(len(list_filter(items, lambda x: x.snippet.type <> 'textMessageEvent')), 0)) AS other_events
      FROM chat_pages GROUP BY video_id) p
LEFT JOIN (SELECT video_id, count(DISTINCT it.id) AS ids FROM items GROUP BY video_id) i USING (video_id)
"""

_ISO_ITEM_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)"


def _item_valid_sql(i: str) -> str:
    blank = "'^" + BLANK_CLASS_SQL + "*$'"
    return (f"({i}.authorDetails.displayName IS NOT NULL AND NOT regexp_matches({i}.authorDetails.displayName, {blank})"
            f" AND {i}.snippet.textMessageDetails.messageText IS NOT NULL"
            f" AND NOT regexp_matches({i}.snippet.textMessageDetails.messageText, {blank})"
            f" AND {i}.snippet.publishedAt IS NOT NULL AND NOT regexp_matches({i}.snippet.publishedAt, {blank})"
            f" AND regexp_full_match({i}.snippet.publishedAt, '{_ISO_ITEM_SQL}')"
            f" AND try_cast({i}.snippet.publishedAt AS TIMESTAMPTZ) IS NOT NULL)")


INGEST_CHAT_PAGES_SQL = f"""
WITH pages AS (
  SELECT poll_id, video_id, page_no, polled_at, items,
         len(list_filter(coalesce(items, []), lambda i: i.snippet.textMessageDetails IS NOT NULL
                                                   AND {_item_valid_sql('i')})) AS valid_n,
         first_value(polled_at) OVER (PARTITION BY video_id ORDER BY page_no) AS t0
  FROM chat_pages),
flags AS (
  SELECT *, coalesce(sum(valid_n) OVER (PARTITION BY video_id ORDER BY page_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 5000
            AND epoch_us(polled_at) - epoch_us(t0) < 3600000000 AS ok
  FROM pages),
taken AS (
  SELECT * FROM flags
  QUALIFY bool_and(ok) OVER (PARTITION BY video_id ORDER BY page_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
items AS (
  SELECT poll_id, video_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS it FROM taken),
valid AS (
  SELECT *, timezone('UTC', try_cast(it.snippet.publishedAt AS TIMESTAMPTZ)) + INTERVAL 8 HOUR AS local_ts
  FROM items WHERE it.snippet.textMessageDetails IS NOT NULL AND {_item_valid_sql('it')})
SELECT poll_id, CAST(item_no AS INTEGER) AS item_no, video_id, it.id AS item_id,
       it.authorDetails.displayName AS author, it.snippet.textMessageDetails.messageText AS message,
       strftime(local_ts, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(local_ts) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(epoch_us(local_ts) % 1000000 AS VARCHAR), 6, '0') END
         || '+08:00' AS published_at
FROM valid
"""

STREAM_CHAT_RATE_SQL = f"""
SELECT video_id, date_trunc('minute', event_time) AS minute, count(*) AS records
FROM ({VALID_RECORDS_SQL}) WHERE video_id IS NOT NULL GROUP BY ALL
"""

STREAM_REJECT_MONITOR_SQL = f"""
SELECT reject_reason, count(*) AS records
FROM ({DECODED_RECORDS_SQL}) WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""
