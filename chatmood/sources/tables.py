"""Explicit schemas and readers for the landed tables.

Every table is read with a declared schema, so a drifting file fails loudly
instead of silently changing types, and Parquet column pruning and filter
pushdown apply from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The chat topic landed record by record: (partition, offset) names a record.
CHAT_WIRE_SCHEMA = "`partition` INT, `offset` BIGINT, broker_ts TIMESTAMP, value BINARY"

# One chat-list API response per row.
CHAT_PAGES_SCHEMA = (
    "poll_id BIGINT, video_id STRING, live_chat_id STRING, page_no BIGINT, "
    "polled_at TIMESTAMP, next_page_token STRING, polling_interval_ms BIGINT, "
    "items ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<type: STRING, publishedAt: STRING, "
    "textMessageDetails: STRUCT<messageText: STRING>>, "
    "authorDetails: STRUCT<channelId: STRING, displayName: STRING, isChatModerator: BOOLEAN>>>"
)

# One video API response per row.
VIDEO_POLLS_SCHEMA = (
    "poll_id BIGINT, video_id STRING, polled_at TIMESTAMP, "
    "items ARRAY<STRUCT<id: STRING, "
    "snippet: STRUCT<title: STRING, channelId: STRING, liveBroadcastContent: STRING>, "
    "liveStreamingDetails: STRUCT<actualStartTime: STRING, actualEndTime: STRING, "
    "activeLiveChatId: STRING, concurrentViewers: STRING>>>"
)

# One video API response of the dashboard header per row; ids follow the order of landing.
TITLE_POLLS_SCHEMA = (
    "poll_id BIGINT, video_id STRING, polled_at TIMESTAMP, landed_at TIMESTAMP, "
    "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, channelId: STRING>>>"
)

# One channel API response per row.
CHANNEL_PAGES_SCHEMA = (
    "channel_id STRING, fetched_at TIMESTAMP, "
    "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, "
    "thumbnails: MAP<STRING, STRUCT<url: STRING, width: BIGINT, height: BIGINT>>>>>"
)

# Sentiment word list: a word may carry a valence weight, a polarity weight or both.
LEXICON_SCHEMA = "word STRING, valence DECIMAL(3,1), polarity DECIMAL(3,2)"

# The service's text logs, one row per line.
LOG_LINES_SCHEMA = "file STRING, line_no BIGINT, line STRING"

# Human sentiment judgements of chat texts.
GOLD_LABELS_SCHEMA = ("label_id BIGINT, message STRING, label STRING, "
                      "annotator_id BIGINT, labeled_at TIMESTAMP")

SCHEMAS = {
    "chat_wire": CHAT_WIRE_SCHEMA,
    "chat_pages": CHAT_PAGES_SCHEMA,
    "video_polls": VIDEO_POLLS_SCHEMA,
    "title_polls": TITLE_POLLS_SCHEMA,
    "channel_pages": CHANNEL_PAGES_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "gold_labels": GOLD_LABELS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
