"""The kept result store: refreshed from new records only, never enriched twice.

The store holds one enriched row per (video, text), the earliest arrival among
all records loaded so far. It only ever grows by files: each load appends the
pairs it adds, the pairs whose surviving record it corrects, and a marker for
every row that it supersedes. Readers leave superseded rows out with an
anti-join on the few markers. A load is one write, so it shows as a whole or not
at all, and loading the same records again appends nothing. The order of loads
doesn't change what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.operators import enrich as E
from chatmood.operators.dedup import ARRIVAL_ORDER, first_arrival
from chatmood.operators.scoring import label_texts
from chatmood.session import written

ADDED, REPLACED, SUPERSEDED = "added", "replaced", "superseded"
ENTRY_SCHEMA = (
    "video_id STRING, message STRING, broker_ts TIMESTAMP, `partition` INT, `offset` BIGINT, author STRING, "
    "published_at STRING, event_time TIMESTAMP, valence_text STRING, polarity_text STRING, tokens ARRAY<STRING>, "
    "content_tokens ARRAY<STRING>, content_text STRING, valence_score DOUBLE, valence_sentiment STRING, "
    "polarity_score DOUBLE, polarity_sentiment STRING, sentiment_match STRING, final_sentiment STRING, "
    "status STRING, scored BOOLEAN, load STRING")
# What follows from a row's text alone.
DERIVED = E.ENRICHED_COLUMNS[E.ENRICHED_COLUMNS.index("valence_text"):]
RECORD = ["partition", "offset"]


def append_entries(entries: DataFrame, path: str) -> None:
    entries.write.mode("append").partitionBy("load").parquet(path)


def create_store(spark: SparkSession, path: str) -> None:
    """Make sure that a store exists at ``path``; entries that it has stay."""
    append_entries(spark.createDataFrame([], ENTRY_SCHEMA), path)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the store, markers included."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(path)


def current_rows(entries: DataFrame) -> DataFrame:
    """The store's rows without those that a later load superseded."""
    gone = entries.where(F.col("status") == SUPERSEDED).select(*RECORD)
    return entries.where(F.col("status") != SUPERSEDED).join(gone, RECORD, "left_anti")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows as the batch enrichment gives them."""
    return current_rows(read_entries(spark, path)).select(*E.ENRICHED_COLUMNS)


def arrivals_of(valid: DataFrame) -> DataFrame:
    """What a load brings: the first arrival of each (video, text) and its number of ``copies``."""
    return first_arrival(valid, ["video_id", "message"], ["author", "published_at", "event_time"], count_as="copies")


def with_labels(changed: DataFrame, entries: DataFrame, lexicon: DataFrame, lex: DataFrame | None = None) -> DataFrame:
    """Add the derived columns: stored ones for texts that the store has; only texts that it lacks are scored.

    One row of each newly scored text is marked ``scored``; later loads read the text's columns there.
    """
    held = entries.where("scored").select("message", *DERIVED)
    texts = changed.groupBy("message").agg(F.min(F.struct(*RECORD)).alias("bearer"))
    fresh = label_texts(texts.join(held, "message", "left_anti"), lexicon, ["message"], lex=lex)
    derived = fresh.select(*held.columns, "bearer").unionByName(held, allowMissingColumns=True)
    scored = F.coalesce(F.struct(*RECORD) == F.col("bearer"), F.lit(False))
    return changed.join(derived, "message").withColumn("scored", scored).drop("bearer")


def refresh_store(path: str, arrivals: DataFrame, lexicon: DataFrame, load: str, lex: DataFrame | None = None) -> None:
    """Merge the ``arrivals`` of new records into the store; its new entries go to the folder named by ``load``.

    Several loads in a row can share the join side ``lex`` of the lexicon.
    """
    spark = arrivals.sparkSession
    stored = read_entries(spark, path)
    rows = current_rows(stored)
    arrival = F.struct(*ARRIVAL_ORDER)
    held = rows.select(F.col("video_id").alias("held_video"), F.col("message").alias("held_message"), arrival.alias("held"))
    same = F.col("video_id").eqNullSafe(F.col("held_video")) & (F.col("message") == F.col("held_message"))
    changed = written(arrivals.join(held, same, "left").where(F.col("held").isNull() | (arrival < F.col("held")))
                      .withColumn("status", F.when(F.col("held").isNull(), ADDED).otherwise(REPLACED))
                      .drop("held_video", "held_message", "copies"), "changed")
    markers = changed.where("held IS NOT NULL").select("held.partition", "held.offset", F.lit(SUPERSEDED).alias("status"))
    entries = with_labels(changed, stored, lexicon, lex).drop("held").unionByName(markers, allowMissingColumns=True)
    append_entries(entries.withColumn("load", F.lit(load)), path)


def load_report(entries: DataFrame) -> DataFrame:
    """Per load: pairs added, in all and by final label, and pairs whose surviving record it corrected."""
    added = F.col("status") == ADDED
    return entries.groupBy("load").agg(
        F.count_if(added).alias("added"), F.count_if(F.col("status") == REPLACED).alias("replaced"),
        *[F.count_if(added & (F.col("final_sentiment") == label)).alias(label) for label in L.LABELS])
