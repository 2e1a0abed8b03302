"""Video and channel metadata from landed API responses.

Each poll is independent, so extraction is a projection; per-video
"latest" values are ``max`` over a (time, id, value) struct, which has a
map-side partial step and needs no sort of a video's polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmood.functions.text import BLANK_CLASS
from chatmood.functions.time import parse_instant

TITLE_NOT_FOUND = "Title not found"
CHANNEL_NOT_FOUND = "Channel ID not found"
# Thumbnail sizes tried for a channel logo, best first.
LOGO_SIZES = ("maxres", "high", "medium", "default")


def first_item(items: str = "items") -> Column:
    """The first element of the items array, null when absent or empty."""
    return F.get(F.col(items), 0)


def non_empty(c: Column) -> Column:
    """The value, or null when it is null or the empty string."""
    return F.when(c != "", c)


def viewers_of(details: Column) -> Column:
    """Concurrent viewers as a signed base-10 integer, trimmed of white
    space; null when absent or not such an integer."""
    raw = details["concurrentViewers"]
    edge = "^[" + BLANK_CLASS + "]+|[" + BLANK_CLASS + "]+$"
    trimmed = F.regexp_replace(raw, edge, "")
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def resolve_live_chats(polls: DataFrame) -> DataFrame:
    """The active live-chat id of each poll; a poll without one cannot start
    a capture."""
    item = first_item()
    chat = non_empty(item["liveStreamingDetails"]["activeLiveChatId"])
    return polls.select("poll_id", "video_id", "polled_at", chat.alias("live_chat_id"),
                        chat.isNotNull().alias("capturable"))


def viewer_counts(polls: DataFrame, keep_state: bool = False) -> DataFrame:
    """Concurrent viewers of each poll, 0 when the response lacks a usable number."""
    item = first_item()
    usable = viewers_of(item["liveStreamingDetails"])
    cols = [F.col("poll_id"), F.col("video_id"), F.col("polled_at"),
            F.coalesce(usable, F.lit(0)).cast("long").alias("viewers")]
    if keep_state:
        cols += [item["snippet"]["liveBroadcastContent"].alias("broadcast_state"),
                 usable.isNotNull().alias("usable")]
    return polls.select(*cols)


def latest_viewers(counts: DataFrame) -> DataFrame:
    """Each video's latest viewer count by (polled_at, poll_id)."""
    latest = counts.groupBy("video_id").agg(
        F.max(F.struct("polled_at", "poll_id", "viewers")).alias("_l"))
    return latest.select("video_id", F.col("_l.polled_at").alias("polled_at"),
                         F.col("_l.viewers").alias("viewers"), F.col("_l.poll_id").alias("poll_id"))


def video_details(polls: DataFrame) -> DataFrame:
    """Title and channel id of each poll, marking a missing channel id."""
    snippet = first_item()["snippet"]
    channel = non_empty(snippet["channelId"])
    return polls.select(
        "poll_id", "video_id", "polled_at",
        F.coalesce(snippet["title"], F.lit(TITLE_NOT_FOUND)).alias("title"),
        channel.alias("channel_id"),
        F.when(channel.isNull(), F.lit(CHANNEL_NOT_FOUND)).alias("error"))


def video_channels(details: DataFrame) -> DataFrame:
    """Each video's channel: that of its latest poll naming one."""
    named = details.filter(F.col("channel_id").isNotNull())
    latest = named.groupBy("video_id").agg(
        F.max(F.struct("polled_at", "poll_id", "channel_id")).alias("_l"))
    return latest.select("video_id", F.col("_l.channel_id").alias("channel_id"))


def channel_logos(channels: DataFrame) -> DataFrame:
    """Each channel's best logo URL from its latest fetch."""
    thumbs = first_item()["snippet"]["thumbnails"]
    urls = [non_empty(F.element_at(thumbs, F.lit(size))["url"]) for size in LOGO_SIZES]
    per_fetch = channels.select("channel_id", "fetched_at",
                                F.coalesce(*urls).alias("logo_url"))
    latest = per_fetch.groupBy("channel_id").agg(
        F.max(F.struct("fetched_at", "logo_url")).alias("_l"))
    return latest.select("channel_id", F.col("_l.logo_url").alias("logo_url"))


def video_info(polls: DataFrame, channels: DataFrame) -> DataFrame:
    """Each video's current title and its channel's best logo URL.

    Both sides are reduced to one row per video or channel before the join.
    """
    d = video_details(polls)
    latest = d.groupBy("video_id").agg(
        F.max(F.struct("polled_at", "poll_id", "title", "channel_id", "error")).alias("_l"))
    cur = latest.select("video_id", F.col("_l.title").alias("title"),
                        F.col("_l.channel_id").alias("channel_id"), F.col("_l.error").alias("error"))
    logos = channel_logos(channels)
    return (cur.join(logos, "channel_id", "left")
            .select("video_id", "title", "channel_id", "logo_url", "error"))


DIMENSION_ATTRIBUTES = ("title", "channel_id", "live_chat_id", "started_at", "ended_at",
                        "broadcast_state")


def poll_attributes(polls: DataFrame) -> DataFrame:
    """Per poll, each dimension attribute stamped with (polled_at, poll_id);
    an attribute that is null or empty carries no stamp."""
    item = first_item()
    snippet, live = item["snippet"], item["liveStreamingDetails"]
    values = {
        "title": non_empty(snippet["title"]),
        "channel_id": non_empty(snippet["channelId"]),
        "live_chat_id": non_empty(live["activeLiveChatId"]),
        "started_at": parse_instant(live["actualStartTime"]),
        "ended_at": parse_instant(live["actualEndTime"]),
        "broadcast_state": non_empty(snippet["liveBroadcastContent"]),
    }
    cols = [F.when(v.isNotNull(), F.struct(F.col("polled_at").alias("at"),
                                           F.col("poll_id").alias("id"), v.alias("v"))).alias(k)
            for k, v in values.items()]
    return polls.select("video_id", *cols, F.col("polled_at").alias("last_polled_at"))


def merge_dimension(stamped: DataFrame) -> DataFrame:
    """Reduce stamped attribute rows to one row per video keeping the latest
    stamp of each attribute. ``max`` is associative and commutative, so any
    order of merging, and merging the same polls twice, gives one result."""
    return stamped.groupBy("video_id").agg(
        *[F.max(a).alias(a) for a in DIMENSION_ATTRIBUTES],
        F.max("last_polled_at").alias("last_polled_at"))


def dimension_view(dim: DataFrame) -> DataFrame:
    """The dimension table with plain attribute values."""
    return dim.select("video_id", *[F.col(a + ".v").alias(a) for a in DIMENSION_ATTRIBUTES],
                      "last_polled_at")
