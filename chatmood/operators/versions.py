"""Versions of each video's title and channel, kept in tables and corrected by late polls.

The polls that name both are kept in one table and the versions in another.
Polls that land touch some videos; only their versions are worked out again and
appended, and readers take each video's latest ones. Loads can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.operators.metadata import first_item, non_empty

POLL_SCHEMA = "poll_id BIGINT, video_id STRING, polled_at TIMESTAMP, title STRING, channel_id STRING, load INT"
VERSION_SCHEMA = ("video_id STRING, version_no INT, title STRING, channel_id STRING, valid_from TIMESTAMP, "
                  "valid_to TIMESTAMP, load INT")


def named_polls(polls: DataFrame) -> DataFrame:
    """Polls whose response has a title and a channel."""
    snippet = first_item()["snippet"]
    named = polls.select("poll_id", "video_id", "polled_at", non_empty(snippet["title"]).alias("title"),
                         non_empty(snippet["channelId"]).alias("channel_id"))
    return named.where("title IS NOT NULL AND channel_id IS NOT NULL")


def video_versions(polls: DataFrame) -> DataFrame:
    """The longest runs of named polls with equal title and channel, in order of time."""
    at = polls.groupBy("video_id", "polled_at").agg(F.max(F.struct("poll_id", "title", "channel_id")).alias("p"))
    name = F.struct("p.title", "p.channel_id")
    order = Window.partitionBy("video_id").orderBy("polled_at")
    begins = at.withColumn("new", ~F.lag(name).over(order).eqNullSafe(name)).where("new")
    return begins.select("video_id", F.row_number().over(order).alias("version_no"), "p.title", "p.channel_id",
                         F.col("polled_at").alias("valid_from"), F.lead("polled_at").over(order).alias("valid_to"))


def append_load(rows: DataFrame, path: str, load: int) -> None:
    rows.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("load").parquet(path)


def land_polls(polls: DataFrame, path: str, load: int) -> None:
    """Take in the polls of one landing, numbered ``load``, and correct the versions of their videos."""
    spark = polls.sparkSession
    append_load(named_polls(polls), path + "/polls", load)
    kept = spark.read.schema(POLL_SCHEMA).parquet(path + "/polls").where(F.col("load") <= load)
    touched = kept.where(F.col("load") == load).select("video_id").distinct()
    append_load(video_versions(kept.drop("load").join(touched, "video_id", "left_semi")), path + "/versions", load)


def current_versions(versions: DataFrame) -> DataFrame:
    """Each video's versions as its latest load left them."""
    latest = versions.groupBy("video_id").agg(F.max("load").alias("load"))
    return versions.join(latest, ["video_id", "load"]).drop("load")


def with_version(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``version_no`` that was valid at each row's ``event_time``; rows before the first one belong to it.

    The versions of a video are joined as one array, so no row is multiplied.
    """
    begins = versions.groupBy("video_id").agg(F.collect_list("valid_from").alias("begins"))
    passed = F.size(F.filter("begins", lambda t: t <= F.col("event_time")))
    return rows.join(begins, "video_id").withColumn("version_no", F.greatest(passed, F.lit(1))).drop("begins")
