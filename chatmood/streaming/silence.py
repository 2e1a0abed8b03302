"""Dead captures: polls that saw a watched live video while none of its chat arrived.

Polls and chat are joined as two streams. A poll waits until the watermarks of
both have passed it, so a matching record can no longer come, and both sides'
state goes once no later row can need it. Streams that end never pass their
last rows; closing them lands a mark far in the future that both read.

A busy video may have any number of polls and records, so rows also meet by time
slots: a record goes to its own slot and the next, the only ones it can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.operators import decode as D
from chatmood.operators import metadata as MD

END_SCHEMA = "video_id STRING, at TIMESTAMP"
END_OF_TIME = "9999-01-01 00:00:00"


def read_ends(spark: SparkSession, path: str) -> DataFrame:
    """The marks that close the streams, as a stream; none until ``close_streams``."""
    spark.createDataFrame([], END_SCHEMA).write.mode("append").parquet(path)
    return spark.readStream.schema(END_SCHEMA).parquet(path)


def close_streams(spark: SparkSession, path: str) -> None:
    """Declare that no earlier row will land any more."""
    end = spark.sql(f"SELECT '' AS video_id, TIMESTAMP'{END_OF_TIME}' AS at")
    end.write.mode("append").parquet(path)


def slot_of(instant: str, reach_s: int) -> Column:
    return F.floor(F.unix_seconds(instant) / reach_s)


def silent_polls(polls: DataFrame, wire: DataFrame, ends: DataFrame, reach_s: int = 60,
                 lateness: str = "1 day") -> DataFrame:
    """Watched live polls (poll_id, video_id, polled_at, viewers) without valid chat in the ``reach_s`` seconds before.

    Rows that land more than ``lateness`` behind the newest are too late to count.
    """
    watched = (MD.viewer_counts(polls, keep_state=True).where("broadcast_state = 'live' AND viewers > 0")
               .select("poll_id", "video_id", "polled_at", "viewers")
               .unionByName(ends.select("video_id", F.col("at").alias("polled_at")), allowMissingColumns=True)
               .withWatermark("polled_at", lateness).withColumn("slot", slot_of("polled_at", reach_s)))
    chat = (D.valid_records(D.decode_records(wire)).select(F.col("video_id").alias("chat_video"), "broker_ts")
            .unionByName(ends.select(F.col("video_id").alias("chat_video"), F.col("at").alias("broker_ts")))
            .withWatermark("broker_ts", lateness).withColumn("first_slot", slot_of("broker_ts", reach_s))
            .withColumn("chat_slot", F.explode(F.array("first_slot", F.col("first_slot") + 1))))
    heard = ((F.col("video_id") == F.col("chat_video")) & (F.col("slot") == F.col("chat_slot"))
             & (F.col("broker_ts") <= F.col("polled_at"))
             & (F.col("broker_ts") >= F.col("polled_at") - F.expr(f"INTERVAL {reach_s} SECONDS")))
    # A test of any other column would reach the marks before the watermark sees them.
    real = F.col("polled_at") < F.lit(END_OF_TIME).cast("timestamp")
    return (watched.join(chat, heard, "left_outer").where(F.col("chat_video").isNull() & real)
            .select("poll_id", "video_id", "polled_at", "viewers"))
