"""Report operators over stored rows and valid records.

Top-k per group uses ``row_number`` over a per-group window; Spark's window
group limit keeps only each group's top rows in every map task before the
shuffle, so a busy video never ships all its rows to one reducer.
Everything else is a grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.functions import labels as L


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def label_counts(label: str = "final_sentiment") -> list[Column]:
    """Counts of the three labels as aggregate expressions."""
    return [F.count_if(F.col(label) == l).alias(l) for l in L.LABELS]


def three_label_rows(wide: DataFrame, keys: list[str], value: str = "n") -> DataFrame:
    """Unpivot positive/negative/neutral count columns into three rows."""
    return wide.unpivot(keys, list(L.LABELS), "sentiment", value)


def pct(n: Column, total: Column, digits: int = 1) -> Column:
    """Percentage rounded half away from zero."""
    return F.round(F.lit(100.0) * n / total, digits)


def minute_of(ts: str | Column) -> Column:
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def hour_of(ts: str | Column) -> Column:
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def gap_sessions(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int) -> DataFrame:
    """Split each key's records into runs where consecutive records are at
    most ``gap_seconds`` apart.

    Exact and skew-proof without sorting a key's records in one task: cut
    time into buckets of the gap's width. Inside a bucket consecutive
    records are always closer than the gap, so only a bucket's first record
    can open a run, and it does exactly when the previous non-empty bucket
    is not the adjacent one, or that bucket's last record is more than the
    gap earlier. Records are first aggregated per (key, bucket) with a
    map-side partial step; the window then runs over buckets, at most
    (time span / gap) rows per key.

    Returns keys, session_no (from 1), session_start, session_end, records.
    """
    gap_us = int(gap_seconds) * 1_000_000
    us = F.unix_micros(F.col(time_col))
    buckets = (df.withColumn("_b", F.floor(us / F.lit(gap_us)).cast("long"))
               .groupBy(*keys, "_b")
               .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_b = F.lag("_b").over(w)
    prev_last = F.lag("_last").over(w)
    opens = (prev_b.isNull() | (prev_b < F.col("_b") - 1)
             | ((F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > F.lit(gap_us)))
    marked = buckets.withColumn("_open", opens.cast("int"))
    run = F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.withColumn("session_no", run.cast("int"))
            .groupBy(*keys, "session_no")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("records")))


def unseen_messages(incoming: DataFrame, feed: DataFrame, keys=("video_id",)) -> DataFrame:
    """Incoming rows whose (message, published_at) pair is not already in
    the feed of the same key; repeats inside ``incoming`` are kept."""
    shown = feed.select(*keys, "message", "published_at").distinct()
    cond = [incoming[k].eqNullSafe(shown[k]) for k in keys] + [
        incoming.message == shown.message, incoming.published_at == shown.published_at]
    return incoming.join(shown, on=cond, how="left_anti")


def merge_feed(feed: DataFrame, incoming: DataFrame, keys=("video_id",)) -> DataFrame:
    """The feed followed by the incoming rows it does not show yet, each
    tagged with its origin."""
    fresh = unseen_messages(incoming, feed, keys)
    return (feed.withColumn("origin", F.lit("feed"))
            .unionByName(fresh.withColumn("origin", F.lit("incoming"))))


def sentiment_counts(stored: DataFrame, label: str = "final_sentiment") -> DataFrame:
    """Exactly three rows, one per label, with zero counts kept; other label
    values are left out."""
    return stored.agg(*label_counts(label)).unpivot([], list(L.LABELS), "sentiment", "n") \
        .select("sentiment", "n")


def sentiment_share(counts: DataFrame) -> DataFrame:
    """Each label's count, the total and its percentage; no rows when the
    total is zero. ``counts`` has three rows, so the total window is tiny."""
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .filter(F.col("total") > 0)
            .select("sentiment", "n", "total", pct(F.col("n"), F.col("total")).alias("pct")))
