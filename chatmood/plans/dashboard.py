"""Named queries over the stored rows: shares, trends, feeds and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.functions import labels as L
from chatmood.functions.time import minute_label
from chatmood.operators import enrich as E
from chatmood.operators import metadata as MD
from chatmood.operators import reports as R
from chatmood.operators.scoring import label_texts, scoring_lexicon, with_clean_text
from chatmood.plans import inputs as I
from chatmood.plans.enrichment import VALID_RECORDS_SQL
from chatmood.plans.kept import kept_rows
from chatmood.session import fresh_path

DISPLAY = ("author", "message", "final_sentiment", "published_at")


def newest_first() -> list:
    return [F.col("event_time").desc(), F.col("partition").desc(), F.col("offset").desc()]


def oldest_first() -> list:
    return [F.col("event_time").asc(), F.col("partition").asc(), F.col("offset").asc()]


def labeled(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Rows selected before scoring, with their scores and labels."""
    return label_texts(rows, I.lexicon(spark, folder), ["video_id", "message"])


def display_fields(df: DataFrame) -> list:
    """The four feed fields with the dashboard's defaults."""
    return [F.coalesce("author", F.lit("Unknown")).alias("author"),
            F.coalesce("message", F.lit("")).alias("message"),
            F.coalesce("final_sentiment", F.lit(L.NEUTRAL)).alias("final_sentiment"),
            F.coalesce("published_at", F.lit("")).alias("published_at")]


def sentiment_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: count, total and share of each final label."""
    wide = I.stored(spark, folder).groupBy("video_id").agg(*R.label_counts())
    rows = R.three_label_rows(wide, ["video_id"])
    total = F.sum("n").over(Window.partitionBy("video_id"))
    return (rows.withColumn("total", total)
            .withColumn("pct", R.pct(F.col("n"), F.col("total")))
            .select("video_id", "sentiment", "n", "total", "pct"))


def sentiment_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and UTC minute: label counts and the mean signed score."""
    agg = (I.stored(spark, folder)
           .groupBy("video_id", R.minute_of("event_time").alias("minute"))
           .agg(F.count(F.lit(1)).alias("rows"), *R.label_counts()))
    return agg.select("video_id", "minute", "rows", "positive", "negative", "neutral",
                      ((F.col("positive") - F.col("negative")) / F.col("rows")).alias("mean_score"))


def sentiment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of each final label across all streams."""
    agg = (I.stored(spark, folder)
           .groupBy(F.window("event_time", "1 hour").alias("w"),
                    F.col("final_sentiment").alias("sentiment"))
           .agg(F.count(F.lit(1)).alias("n")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "sentiment", "n")


def fusion_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """The nine (valence, polarity) label cells with counts and fused label."""
    stored = I.stored(spark, folder)
    wide = stored.groupBy("valence_sentiment").agg(
        *[F.count_if(F.col("polarity_sentiment") == l).alias(l) for l in L.LABELS])
    grid = spark.createDataFrame([(l,) for l in L.LABELS], "valence_sentiment string")
    full = grid.join(wide, "valence_sentiment", "left")
    cells = full.unpivot("valence_sentiment", list(L.LABELS), "polarity_sentiment", "n")
    return cells.select(
        "valence_sentiment", "polarity_sentiment", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        L.fuse_sentiment("valence_sentiment", "polarity_sentiment").alias("final_sentiment"),
        (F.col("valence_sentiment") == F.col("polarity_sentiment")).alias("agree"))


def content_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's 20 most frequent content words."""
    words = (with_clean_text(I.arrivals(spark, folder))
             .select("video_id", F.explode("content_tokens").alias("token"))
             .filter(F.col("token") != "")
             .groupBy("video_id", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    top = R.top_k(words, ["video_id"], [F.col("occurrences").desc(), F.col("token")], 20)
    return top.select("video_id", "rank", "token", "occurrences")


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: rows with at least one word each scorer knows."""
    flags = E.enrich_by_video(I.valid_deliveries(spark, folder), I.lexicon(spark, folder),
                              extra=("valence_matched", "polarity_matched"))
    agg = flags.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valence_matched").alias("valence_matched"),
        F.count_if("polarity_matched").alias("polarity_matched"))
    return agg.select("video_id", "rows", "valence_matched", "polarity_matched",
                      (F.col("valence_matched") / F.col("rows")).alias("valence_share"),
                      (F.col("polarity_matched") / F.col("rows")).alias("polarity_share"))


def lexicon_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 content words in most stored rows that no lexicon entry covers."""
    stored = with_clean_text(I.arrivals(spark, folder))
    lex = scoring_lexicon(I.lexicon(spark, folder))
    per_row = (stored.select("video_id", "message", F.explode("content_tokens").alias("token"))
               .filter(F.col("token") != "")
               .join(lex, F.col("token") == F.col("_w"), "left_anti")
               .groupBy("video_id", "message", "token").agg(F.count(F.lit(1)).alias("occ")))
    per_token = per_row.groupBy("token").agg(F.count(F.lit(1)).alias("rows"),
                                             F.sum("occ").alias("occurrences"))
    ranked = per_token.orderBy(F.col("rows").desc(), F.col("occurrences").desc(), "token").limit(50)
    w = Window.orderBy(F.col("rows").desc(), F.col("occurrences").desc(), "token")
    return ranked.select(F.row_number().over(w).alias("rank"), "token", "rows", "occurrences")


def negative_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows, checked every minute, that turn mostly negative."""
    stored = I.stored(spark, folder).filter(F.col("video_id").isNotNull())
    agg = (stored.groupBy("video_id", F.window("event_time", "5 minutes", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("final_sentiment") == L.NEGATIVE).alias("negative")))
    share = F.col("negative") / F.col("rows")
    return (agg.filter((F.col("rows") >= 20) & (share >= 0.5))
            .select("video_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "rows", "negative",
                    share.alias("neg_share")))


def sample_for_labeling(spark: SparkSession, folder: str, per_stratum: int = 20,
                        seed: int = 17) -> DataFrame:
    """Up to 20 random stored rows per (video, final label) for annotators.

    The random order is a seeded hash of the row key, so the sample is
    uniform, repeatable and independent of partitioning.
    """
    stored = I.stored(spark, folder).filter(F.col("video_id").isNotNull())
    key = F.xxhash64(F.lit(seed), "video_id", "message")
    picked = R.top_k(stored.withColumn("_r", key), ["video_id", "final_sentiment"],
                     [F.col("_r"), F.col("message")], per_stratum)
    return picked.select("video_id", "message", "final_sentiment", "event_time")


def chat_history(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """Each video's earliest ``n`` stored messages as display fields."""
    top = labeled(spark, folder, R.top_k(I.arrivals(spark, folder), ["video_id"], oldest_first(), n))
    return top.select("video_id", "rank", *display_fields(top), "event_time")


def latest_messages(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each video's ``n`` newest stored messages, newest first."""
    top = labeled(spark, folder, R.top_k(I.arrivals(spark, folder), ["video_id"], newest_first(), n))
    return top.select("video_id", "rank", "message", "author", "published_at", "event_time",
                      "valence_sentiment", "polarity_sentiment", "sentiment_match",
                      "final_sentiment")


def messages_since(spark: SparkSession, folder: str,
                   cursor: str = "2026-03-05T00:00:00Z") -> DataFrame:
    """Every stored row strictly after the cursor instant, with the next cursor.

    The next cursor is a scalar subquery (one value), not a window over all rows.
    """
    newer = I.arrivals(spark, folder)
    if cursor:
        newer = newer.filter(F.col("event_time") > F.lit(cursor).cast("timestamp"))
    next_cursor = newer.select(F.max("event_time")).scalar()
    return labeled(spark, folder, newer).select("video_id", "message", "partition", "offset", "event_time",
                        "final_sentiment", next_cursor.alias("next_cursor"))


def merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's loaded history plus pushed newest rows not already shown."""
    feed = chat_history(spark, folder).select("video_id", *DISPLAY)
    latest = latest_messages(spark, folder)
    incoming = latest.select("video_id", *display_fields(latest))
    return R.merge_feed(feed, incoming).select("video_id", "origin", *DISPLAY)


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The three final-label counts, zeros kept."""
    return R.sentiment_counts(I.stored(spark, folder))


def total_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's message total: the sum of the three label counts
    (rows with any other label would be left out)."""
    return R.sentiment_counts(I.stored(spark, folder)).agg(F.sum("n").alias("total"))


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each label's count and percentage; no rows when nothing is labeled."""
    return R.sentiment_share(sentiment_counts(spark, folder))


def sentiment_trend(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Each video's last ``n`` messages as (HH:mm, +1/0/-1) points, oldest first."""
    return trend_points(labeled(spark, folder, latest_rows(I.arrivals(spark, folder), n)))


def latest_rows(rows: DataFrame, n: int = 50) -> DataFrame:
    return R.top_k(rows, ["video_id"], newest_first(), n, "_rn")


def trend_points(top: DataFrame) -> DataFrame:
    """Numbered latest rows of each video as points, oldest first."""
    size = F.count(F.lit(1)).over(Window.partitionBy("video_id"))
    return top.select("video_id", (size - F.col("_rn") + 1).cast("int").alias("position"),
                      minute_label("event_time").alias("time"),
                      L.signed_sentiment("final_sentiment").alias("score"))


def stored_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored rows and of distinct video ids (null counts as one)."""
    return I.arrivals(spark, folder).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("video_id")).alias("videos"))


def channel_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Final labels rolled up from videos to their channels.

    Stored rows are reduced to per-video label counts before the join, so
    the join moves one row per video, not one per message.
    """
    per_video = I.stored(spark, folder).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("messages"), *R.label_counts())
    channel = MD.video_channels(MD.video_details(I.table(spark, folder, "video_polls")))
    joined = per_video.join(channel, "video_id", "left")
    agg = joined.groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("videos"), F.sum("messages").alias("messages"),
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"),
        F.sum("neutral").alias("neutral"))
    return agg.withColumn("negative_share", F.col("negative") / F.col("messages"))


def dashboard_pages(stored: DataFrame, polls: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per video with everything its dashboard page shows.

    Stored rows, polls and trend points are reduced to one row per video
    before they are joined.
    """
    chat = stored.groupBy("video_id").agg(*R.label_counts())
    trend = (trend_points(latest_rows(stored)).groupBy("video_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "time", "score"))).alias("points")))
    about = MD.video_info(polls, channels).select("video_id", "title", "logo_url")
    viewers = MD.latest_viewers(MD.viewer_counts(polls)).select("video_id", "viewers")
    counts = {label: F.coalesce(label, F.lit(0)) for label in L.LABELS}
    messages = sum(counts.values())
    return (chat.join(about, "video_id", "full").join(viewers, "video_id", "left").join(trend, "video_id", "left")
            .filter(F.col("video_id").isNotNull())
            .select("video_id", "title", "logo_url", F.coalesce("viewers", F.lit(0)).alias("viewers"),
                    messages.alias("messages"), *[n.alias(label) for label, n in counts.items()],
                    *[F.when(messages > 0, R.pct(n, messages)).alias(f"{label}_pct") for label, n in counts.items()],
                    F.transform(F.coalesce("points", F.array()), lambda p: F.struct(p["time"], p["score"]))
                    .alias("trend")))


def serve_dashboard(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Every video's dashboard page from the kept result store. Chat that the
    store has is never enriched again; ``store`` names one kept by earlier sessions."""
    return dashboard_pages(kept_rows(spark, folder, store), I.table(spark, folder, "video_polls"),
                           I.table(spark, folder, "channel_pages"))


def rescore_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored rows as a bucketed result table, re-score them with
    the current lexicon and merge only the changed rows back; returns the
    merged table."""
    from chatmood.operators.store import rescore_and_merge, write_store
    store = fresh_path(spark, "store")
    write_store(I.stored(spark, folder), store)
    rescore_and_merge(spark, store, I.lexicon(spark, folder), store + "-staging")
    return spark.read.parquet(store).select(
        "video_id", "message", "valence_score", "valence_sentiment", "polarity_score",
        "polarity_sentiment", "sentiment_match", "final_sentiment", "changed")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests. The store holds one row per distinct
# (video_id, message) among valid records, so its size needs no scoring.

STORED_COUNT_SQL = f"""
SELECT count(*) AS n, count(DISTINCT struct_pack(v := video_id)) AS videos
FROM (SELECT DISTINCT video_id, message FROM ({VALID_RECORDS_SQL}))
"""
