"""Benchmark decontamination by shared word n-grams, in DataFrame functions only.

The windows of all benchmark items form a broadcast hash table; every window
of every document probes it, and a hit counts once the words themselves
agree. An item shorter than the window is a window of its own length.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Null and empty texts have no words and no hits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmood.session import checkpoint_root

WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Above this many benchmark windows the join is left to shuffle instead of broadcast.
BROADCAST_WINDOWS = 5_000_000


def normal_words(text: Column) -> Column:
    """Array of a text's normalised words."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, NOT_WORD), ""), F.array().cast("array<string>"))


def windows(words: str, lengths: list[int]) -> Column:
    """Array of (pos, len, key) for every window of the given lengths; pos counts from 1."""
    def of(length: int) -> Column:
        count = F.size(words) - (length - 1)
        return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: F.struct(
            i.alias("pos"), F.lit(length).alias("len"), F.xxhash64(F.slice(words, i, length)).alias("key"))))
    return F.concat(*[F.coalesce(of(n), F.array().cast("array<struct<pos:int,len:int,key:bigint>>"))
                      for n in lengths])


def benchmark_windows(items: DataFrame, item_id: str, text: str, window: int) -> tuple[DataFrame, list[int]]:
    """Distinct benchmark windows (key, gram, item_ids) and the window lengths that occur."""
    split = items.select(F.col(item_id).cast("string").alias("item_id"), normal_words(F.col(text)).alias("words"))
    lengths = sorted(r[0] for r in split.where("size(words) > 0")
                     .select(F.least(F.size("words"), F.lit(window))).distinct().collect())
    if not lengths:
        lengths = [window]
    grams = (split.select("item_id", "words", F.explode(windows("words", lengths)).alias("w"))
             .where(F.col("w.len") == F.least(F.size("words"), F.lit(window)))
             .select("item_id", F.col("w.key").alias("gram_key"),
                     F.slice("words", F.col("w.pos"), F.col("w.len")).alias("gram"))
             .groupBy("gram_key", "gram").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return grams, lengths


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one of the (pos, len) windows."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.sort_array(hits), start, lambda acc, hit: F.struct(
        F.greatest(acc["end"], hit["pos"] + hit["len"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), hit["pos"] + hit["len"] - F.greatest(acc["end"], hit["pos"]))).alias("n")),
        lambda acc: acc["n"])


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document id: (doc_id, n_words, hits, item_ids).

    ``hits`` lists the (pos, len) windows of the document that occur in an
    item; ``item_ids`` the items they come from, sorted as strings. Items
    without an id still hit, but are not listed. Rows that repeat an id are
    reported together.
    """
    grams, lengths = benchmark_windows(items, item_id, item_text, window)
    checkpoint_root(docs.sparkSession)
    grams = grams.checkpoint()
    if grams.count() <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    # The first element stands for the document itself, so one pass also reports documents without hits.
    header = F.array(F.struct(F.lit(0).alias("pos"), F.size("words").alias("len"),
                              F.lit(None).cast("bigint").alias("key")))
    probes = (docs.select(F.col(doc_id).alias("doc_id"), normal_words(F.col(text)).alias("words"))
              .select("doc_id", "words", F.explode(F.concat(header, windows("words", lengths))).alias("w"))
              .select("doc_id", "words", "w.pos", "w.len", "w.key"))
    found = (probes.join(grams, F.col("key") == F.col("gram_key"), "left")
             .where((F.col("pos") == 0) | (F.slice("words", F.col("pos"), F.col("len")) == F.col("gram"))))
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("pos") == 0, F.col("len"))).cast("long").alias("n_words"),
        F.collect_set(F.when(F.col("pos") > 0, F.struct("pos", "len"))).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents that share no window with a benchmark item, with all their columns.

    Texts are judged, not ids, so rows without an id or with a shared one are judged one by one.
    """
    digest = F.md5(text)
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    hit = (benchmark_hits(texts, items, "digest", **options).where(F.size("hits") > 0)
           .select(F.col("doc_id").alias("__hit")))
    return docs.join(hit, digest == F.col("__hit"), "left_anti")


def remove_hits(text: Column, hits: Column) -> Column:
    """The text without the words inside ``hits``; what stands between the other words stays."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    words, gaps = F.regexp_extract_all(text, F.lit(word), F.lit(0)), F.split(text, word)
    kept = F.transform(words, lambda w, i: F.when(
        F.exists(hits, lambda h: (i + 1 >= h["pos"]) & (i + 1 < h["pos"] + h["len"])), "").otherwise(w))
    return F.array_join(F.zip_with(gaps, kept, lambda g, w: F.concat(g, F.coalesce(w, F.lit("")))), "")
