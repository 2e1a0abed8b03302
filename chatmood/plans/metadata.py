"""Named queries over video polls and channel responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.functions.time import parse_instant, seconds_between
from chatmood.operators import metadata as MD
from chatmood.operators import reports as R
from chatmood.operators.store import upsert_video_dimension
from chatmood.plans import inputs as I
from chatmood.plans.enrichment import BLANK_CLASS_SQL, VALID_RECORDS_SQL
from chatmood.session import fresh_path


def _polls(spark, folder):
    return I.table(spark, folder, "video_polls")


def resolve_live_chats(spark: SparkSession, folder: str) -> DataFrame:
    return MD.resolve_live_chats(_polls(spark, folder))


def viewer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return MD.viewer_counts(_polls(spark, folder))


def video_details(spark: SparkSession, folder: str) -> DataFrame:
    return MD.video_details(_polls(spark, folder)).drop("polled_at")


def video_info(spark: SparkSession, folder: str) -> DataFrame:
    return MD.video_info(_polls(spark, folder), I.table(spark, folder, "channel_pages"))


def video_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all polls into an empty dimension table, then upsert the same
    polls again; the second merge leaves the table unchanged."""
    polls = _polls(spark, folder)
    first = upsert_video_dimension(spark, polls, fresh_path(spark, "video_dim"))
    second = upsert_video_dimension(spark, polls, fresh_path(spark, "video_dim"), first)
    return MD.dimension_view(spark.read.parquet(second))


def viewer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per live video and UTC minute: polls and min/max usable viewers."""
    counts = MD.viewer_counts(_polls(spark, folder), keep_state=True)
    live = counts.filter((F.col("broadcast_state") == "live") & F.col("usable"))
    return (live.groupBy("video_id", R.minute_of("polled_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("polls"), F.max("viewers").alias("max_viewers"),
                 F.min("viewers").alias("min_viewers")))


def stream_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's broadcast life: live span, reported end and peak audience."""
    polls = _polls(spark, folder)
    item = MD.first_item()
    ended = parse_instant(item["liveStreamingDetails"]["actualEndTime"])
    rows = polls.select(
        "video_id", "polled_at", ended.alias("_ended"),
        item["snippet"]["liveBroadcastContent"].alias("broadcast_state"),
        F.coalesce(MD.viewers_of(item["liveStreamingDetails"]), F.lit(0)).alias("viewers"))
    is_live = F.col("broadcast_state") == "live"
    agg = rows.groupBy("video_id").agg(
        F.min(F.when(is_live, F.col("polled_at"))).alias("first_live_at"),
        F.max(F.when(is_live, F.col("polled_at"))).alias("last_live_at"),
        F.min("_ended").alias("ended_at"),
        F.max(F.when(is_live, F.col("viewers"))).alias("peak_viewers"),
        F.count(F.lit(1)).alias("polls"))
    return agg.select("video_id", "first_live_at", "last_live_at", "ended_at",
                      seconds_between("first_live_at", "last_live_at").alias("live_s"),
                      "peak_viewers", "polls")


def engagement_vs_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Chat messages per video minute against the latest earlier viewer poll.

    A poll can serve only the eleven chat minutes whose window
    [minute - 10 min, minute + 60 s) holds it, so each poll is expanded to
    those minutes and reduced to the latest poll per (video, minute) before
    an equi-join with the chat minutes: an as-of join without a range
    condition or pairs beyond eleven per poll.
    """
    chat = (I.valid(spark, folder).filter(F.col("video_id").isNotNull())
            .groupBy("video_id", R.minute_of("event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages")))
    counts = MD.viewer_counts(_polls(spark, folder))
    served = counts.select("video_id", "polled_at", "poll_id", "viewers",
                           F.explode(F.sequence(F.lit(0), F.lit(10))).alias("_k"))
    served = served.withColumn(
        "minute", R.minute_of("polled_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k")))
    best = served.groupBy("video_id", "minute").agg(
        F.max(F.struct("polled_at", "poll_id", "viewers")).alias("_p"))
    joined = chat.join(best, ["video_id", "minute"], "left")
    viewers = F.col("_p.viewers")
    return joined.select(
        "video_id", "minute", "messages", viewers.alias("viewers"),
        F.when(viewers > 0, F.lit(1000.0) * F.col("messages") / viewers).alias("per_1k_viewers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_VIEWERS_SQL = (f"CASE WHEN regexp_full_match(regexp_replace(items[1].liveStreamingDetails.concurrentViewers, "
                f"'^{BLANK_CLASS_SQL}+|{BLANK_CLASS_SQL}+$', '', 'g'), '[+-]?[0-9]+') "
                f"THEN try_cast(regexp_replace(items[1].liveStreamingDetails.concurrentViewers, "
                f"'^{BLANK_CLASS_SQL}+|{BLANK_CLASS_SQL}+$', '', 'g') AS BIGINT) END")

VIEWER_COUNTS_SQL = f"""
SELECT poll_id, video_id, polled_at, coalesce({_VIEWERS_SQL}, 0) AS viewers FROM video_polls
"""

RESOLVE_LIVE_CHATS_SQL = """
SELECT poll_id, video_id, polled_at, nullif(items[1].liveStreamingDetails.activeLiveChatId, '') AS live_chat_id,
       nullif(items[1].liveStreamingDetails.activeLiveChatId, '') IS NOT NULL AS capturable
FROM video_polls
"""

VIDEO_DETAILS_SQL = """
SELECT poll_id, video_id, coalesce(items[1].snippet.title, 'Title not found') AS title,
       nullif(items[1].snippet.channelId, '') AS channel_id,
       CASE WHEN nullif(items[1].snippet.channelId, '') IS NULL THEN 'Channel ID not found' END AS error
FROM video_polls
"""

VIEWER_TIMELINE_SQL = f"""
SELECT video_id, date_trunc('minute', polled_at) AS minute, count(*) AS polls,
       max(v) AS max_viewers, min(v) AS min_viewers
FROM (SELECT video_id, polled_at, {_VIEWERS_SQL} AS v,
             items[1].snippet.liveBroadcastContent AS state FROM video_polls)
WHERE state = 'live' AND v IS NOT NULL
GROUP BY ALL
"""

LATEST_VIEWERS_SQL = f"""
SELECT video_id, polled_at, viewers, poll_id
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, poll_id DESC) AS rn
      FROM ({VIEWER_COUNTS_SQL}))
WHERE rn = 1
"""

STREAM_LIFECYCLE_SQL = f"""
SELECT video_id,
       min(polled_at) FILTER (WHERE state = 'live') AS first_live_at,
       max(polled_at) FILTER (WHERE state = 'live') AS last_live_at,
       min(ended) AS ended_at,
       (epoch_us(max(polled_at) FILTER (WHERE state = 'live'))
        - epoch_us(min(polled_at) FILTER (WHERE state = 'live'))) / 1e6 AS live_s,
       max(viewers) FILTER (WHERE state = 'live') AS peak_viewers,
       count(*) AS polls
FROM (SELECT video_id, polled_at, items[1].snippet.liveBroadcastContent AS state,
             try_cast(nullif(items[1].liveStreamingDetails.actualEndTime, '') AS TIMESTAMPTZ) AS ended,
             coalesce({_VIEWERS_SQL}, 0) AS viewers
      FROM video_polls)
GROUP BY video_id
"""

VIDEO_INFO_SQL = """
WITH latest AS (
  SELECT video_id, coalesce(items[1].snippet.title, 'Title not found') AS title,
         nullif(items[1].snippet.channelId, '') AS channel_id
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, poll_id DESC) AS rn
        FROM video_polls) WHERE rn = 1),
logos AS (
  SELECT channel_id,
         coalesce(nullif(items[1].snippet.thumbnails['maxres'].url, ''),
                  nullif(items[1].snippet.thumbnails['high'].url, ''),
                  nullif(items[1].snippet.thumbnails['medium'].url, ''),
                  nullif(items[1].snippet.thumbnails['default'].url, '')) AS logo_url
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC) AS rn
        FROM channel_pages) WHERE rn = 1)
SELECT video_id, title, channel_id, logo_url,
       CASE WHEN channel_id IS NULL THEN 'Channel ID not found' END AS error
FROM latest LEFT JOIN logos USING (channel_id)
"""

ENGAGEMENT_VS_VIEWERS_SQL = f"""
WITH chat AS MATERIALIZED (
  SELECT video_id, date_trunc('minute', event_time) AS minute, count(*) AS messages
  FROM ({VALID_RECORDS_SQL}) WHERE video_id IS NOT NULL GROUP BY ALL),
polls AS (SELECT video_id, timezone('UTC', polled_at) AS polled_at, poll_id, viewers
          FROM ({VIEWER_COUNTS_SQL})),
best AS (
  SELECT c.video_id, c.minute, p.viewers,
         row_number() OVER (PARTITION BY c.video_id, c.minute ORDER BY p.polled_at DESC, p.poll_id DESC) AS rn
  FROM chat c JOIN polls p ON p.video_id = c.video_id
   AND p.polled_at < c.minute + INTERVAL 60 SECOND AND p.polled_at >= c.minute - INTERVAL 10 MINUTE)
SELECT c.video_id, c.minute, c.messages, b.viewers,
       CASE WHEN b.viewers > 0 THEN 1000.0 * c.messages / b.viewers END AS per_1k_viewers
FROM chat c LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (video_id, minute)
"""

VIDEO_DIMENSION_UPSERT_SQL = """
WITH a AS (
  SELECT video_id, polled_at, poll_id,
         nullif(items[1].snippet.title, '') AS title,
         nullif(items[1].snippet.channelId, '') AS channel_id,
         nullif(items[1].liveStreamingDetails.activeLiveChatId, '') AS live_chat_id,
         try_cast(nullif(items[1].liveStreamingDetails.actualStartTime, '') AS TIMESTAMPTZ) AS started_at,
         try_cast(nullif(items[1].liveStreamingDetails.actualEndTime, '') AS TIMESTAMPTZ) AS ended_at,
         nullif(items[1].snippet.liveBroadcastContent, '') AS broadcast_state
  FROM video_polls)
SELECT video_id,
       arg_max(title, (polled_at, poll_id)) FILTER (WHERE title IS NOT NULL) AS title,
       arg_max(channel_id, (polled_at, poll_id)) FILTER (WHERE channel_id IS NOT NULL) AS channel_id,
       arg_max(live_chat_id, (polled_at, poll_id)) FILTER (WHERE live_chat_id IS NOT NULL) AS live_chat_id,
       arg_max(started_at, (polled_at, poll_id)) FILTER (WHERE started_at IS NOT NULL) AS started_at,
       arg_max(ended_at, (polled_at, poll_id)) FILTER (WHERE ended_at IS NOT NULL) AS ended_at,
       arg_max(broadcast_state, (polled_at, poll_id)) FILTER (WHERE broadcast_state IS NOT NULL) AS broadcast_state,
       max(polled_at) AS last_polled_at
FROM a GROUP BY video_id
"""
