"""Result-store maintenance: re-scoring merges and dimension upserts.

Tables are plain Parquet folders. The result table is bucketed by a hash of
its key, so a re-scoring merge replaces only the bucket folders holding
changed rows (staged first, then swapped in by a dynamic partition
overwrite) and leaves every other file alone. The video dimension is kept
as per-attribute stamps, so merging is a ``max`` and any order converges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.operators import metadata as MD
from chatmood.operators.scoring import label_texts

RESCORED = ("valence_score", "valence_sentiment", "polarity_score", "polarity_sentiment",
            "sentiment_match", "final_sentiment")


# Buckets of the result table: a merge rewrites only the buckets it touches.
STORE_BUCKETS = 64


def store_bucket(buckets: int = STORE_BUCKETS) -> F.Column:
    """The bucket of a stored row, a hash of its (video_id, message) key."""
    return F.pmod(F.xxhash64("video_id", "message"), F.lit(buckets)).cast("int")


def by_bucket(rows: DataFrame) -> DataFrame:
    """Rows gathered by bucket, in tasks of bounded size: each sorts its rows in memory to write them."""
    return rows.hint("rebalance", "bucket")


def write_store(stored: DataFrame, path: str, buckets: int = STORE_BUCKETS) -> None:
    """Write stored rows as a result table bucketed by key, none marked changed."""
    (by_bucket(stored.withColumn("changed", F.lit(False)).withColumn("bucket", store_bucket(buckets)))
     .write.mode("overwrite").partitionBy("bucket").parquet(path))


def rescore_and_merge(spark: SparkSession, store_path: str, lexicon: DataFrame,
                      staging_path: str) -> str:
    """Re-score every stored (video_id, message) with ``lexicon`` and merge
    the rows whose scores or labels changed into the table at ``store_path``.

    Rows are matched on (video_id, message); none is added or removed. The
    new content of only the touched buckets (those holding a changed row,
    or a row still marked changed by the previous merge) is staged first and
    then replaces just those bucket folders; every other file of the table
    is left as it is. A rerun with the same lexicon marks nothing changed.
    """
    stored = spark.read.parquet(store_path)
    derived = ("valence_text", "polarity_text", "tokens", "content_tokens", "content_text")
    base = [c for c in stored.columns if c not in RESCORED and c not in derived and c != "changed"]
    fresh = label_texts(stored.select(*base), lexicon, ["video_id", "message"])
    old = stored.select("video_id", "message", F.col("changed").alias("_was_changed"),
                        *[F.col(c).alias("_old_" + c) for c in RESCORED])
    joined = fresh.join(old, on=[fresh.video_id.eqNullSafe(old.video_id),
                                 fresh.message == old.message], how="inner") \
        .drop(old.video_id).drop(old.message)
    differs = None
    for c in RESCORED:
        d = ~F.col(c).eqNullSafe(F.col("_old_" + c))
        differs = d if differs is None else differs | d
    merged = joined.withColumn("changed", differs)
    # Bucket ids are bounded by the bucket count, so they may come to the driver.
    touched = [r.bucket for r in merged.filter(F.col("changed") | F.col("_was_changed"))
               .select("bucket").distinct().collect()]
    if not touched:
        return store_path
    rewrite = merged.filter(F.col("bucket").isin(touched)).select(*stored.columns)
    by_bucket(rewrite).write.mode("overwrite").partitionBy("bucket").parquet(staging_path)
    staged = spark.read.schema(stored.schema).parquet(staging_path)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store_path))
    return store_path


def upsert_video_dimension(spark: SparkSession, polls: DataFrame, out_path: str,
                           current_path: str | None = None) -> str:
    """Merge polls into the per-video dimension table at ``current_path``
    (none: an empty table) and write the result to ``out_path``.

    The table keeps every attribute as a (polled_at, poll_id, value) stamp,
    so merging is a ``max`` per attribute: reruns, late polls and any merge
    order converge to the same table.
    """
    stamped = MD.poll_attributes(polls)
    if current_path:
        stamped = spark.read.parquet(current_path).unionByName(stamped)
    MD.merge_dimension(stamped).write.mode("overwrite").parquet(out_path)
    return out_path


def compact_by_date(spark: SparkSession, store_path: str, out_path: str,
                    rows_per_file: int = 5_000_000) -> str:
    """Rewrite the stream's per-batch result store by UTC event date.

    Micro-batches leave many small files keyed by batch id; history queries
    filter on time. Rows are range-partitioned by (date, video, time) so each
    date folder gets few, large, time-clustered files and a date filter
    prunes whole folders; ``maxRecordsPerFile`` caps file size. Rows without
    an event time go to a null date folder.
    """
    stored = spark.read.parquet(store_path)
    dated = stored.withColumn("event_date", F.to_date("event_time"))
    (dated.repartitionByRange("event_date", "video_id", "event_time")
     .sortWithinPartitions("event_date", "video_id", "event_time")
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .partitionBy("event_date").parquet(out_path))
    return out_path
