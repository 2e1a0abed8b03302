"""Chat history at every level from stored hourly summaries.

A summary holds exact counts and two sketches for one video and hour. Sketches
merge like sums, so every longer period and wider scope comes from the
summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.operators.scoring import label_texts

# 2**14 registers: a standard error of 0.8%, so counts stay within 5% with six deviations to spare.
SKETCH_BITS = 14
PERIODS = {"hour": "hour", "day": "day", "all": None}
SCOPES = {"video": "video_id", "channel": "channel_id", "all": None}


def label_records(records: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Records and their final labels per ``keys``; equal texts of a group are scored once."""
    texts = label_texts(records.groupBy(*keys, "message").agg(F.count("*").alias("n")), lexicon, [*keys, "message"])
    return texts.groupBy(*keys).agg(F.sum("n").alias("records"), *[
        F.sum(F.when(F.col("final_sentiment") == label, F.col("n")).otherwise(0)).alias(label) for label in L.LABELS])


def hourly_summaries(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One summary per video and hour of records (video_id, hour, author, message)."""
    keys = ["video_id", "hour"]
    sketches = records.groupBy(*keys).agg(F.hll_sketch_agg("author", SKETCH_BITS).alias("authors"),
                                          F.hll_sketch_agg("message", SKETCH_BITS).alias("messages"))
    return label_records(records, lexicon, keys).join(sketches, keys)


def all_levels(summaries: DataFrame, channels: DataFrame) -> DataFrame:
    """Totals for every period and scope; ``channels`` gives each video's channel."""
    rows = (summaries.join(channels, "video_id", "left")
            .withColumn("day", F.date_trunc("day", "hour")))
    levels = [[c for c in (period, scope) if c] for period in PERIODS.values() for scope in SCOPES.values()]

    def level(columns: dict) -> F.Column:
        chosen = F.lit("all")
        for name, column in columns.items():
            if column:
                chosen = F.when(F.grouping(column) == 0, name).otherwise(chosen)
        return chosen
    sums = [F.sum(c).alias(c) for c in ("records", *L.LABELS)]
    sizes = [F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(c) for c in ("authors", "messages")]
    return (rows.groupingSets([[F.col(c) for c in cols] for cols in levels], "hour", "day", "video_id", "channel_id")
            .agg(level(PERIODS).alias("period"), level(SCOPES).alias("scope"), *sums, *sizes)
            .select("period", F.coalesce("hour", "day").alias("period_start"), "scope",
                    F.coalesce("video_id", "channel_id").alias("scope_id"), "records", *L.LABELS, "authors", "messages"))
