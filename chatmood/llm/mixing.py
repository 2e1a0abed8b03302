"""Mixing sources to target weights.

Every source gets a target number of words. Whole passes over the source
(epochs) come first; what is left of the target is drawn by weighted sampling
without replacement: each document has an exponential key divided by its
quality weight, the source is read in key order, and a running sum of sizes
stops at the target. The document at the stop gives only its first words, so
every target is met to the word.

Keys are cut into slices by their logarithm and summed per slice first, so a
source that holds most of the documents is never sorted in one task. Whatever the
quality weights are, no slice is expected to get over half a percent of a source.
Keys depend on ``seed`` and the document id alone: reruns agree.

A null text has no words and is never taken. Documents without a source form
one source of their own, placed last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmood.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
# Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix, as a share of all words.
BUDGET = 1.5
# A document is taken at most this often.
MAX_EPOCHS = 2
SLICES_PER_DOUBLING = 64
LEAST_QUALITY = 0.05


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters, spaces and line ends in a text: low for markup and symbol noise."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(kept / F.nullif(F.length(text), F.lit(0)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources share the budget by weight. A source stops at ``max_epochs``
    times its size and the others share what it leaves. Every uncapped source
    ends at the same level per unit of weight, found by filling the sources in
    the order in which they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    named = (sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("cap", (F.col("source_size") * max_epochs).cast("double")))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, every = order.rowsBetween(Window.unboundedPreceding, -1), \
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing), \
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * budget
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = named.withColumn("place", F.row_number().over(order)).withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct("place", "level"))
    shared = F.min(fits).over(every)["level"]
    return (filled.withColumn("shared", shared)
            .withColumn("target", F.least("cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                quality: Column | None = None, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``taken`` counts the words the mix takes from a document over all
    epochs. ``quality`` is a column of positive weights; by default the share
    of letters in the text. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    weight = F.greatest(quality if quality is not None else letter_share(F.col(text)), F.lit(LEAST_QUALITY))
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + F.lit(1.0)) / F.lit(2.0 ** 53 + 2)
    measured = (docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                            word_count(F.col(text)).alias("size"), (-F.log(draw) / weight).alias("key"))
                .withColumn("slice", F.floor(F.log2("key") * SLICES_PER_DOUBLING)).checkpoint())

    slices = measured.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, budget, max_epochs)
    plan = (offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
            .select(F.col("o.source").alias("in_source"), F.col("slice").alias("in_slice"),
                    "offset", "source_size", "target"))

    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
    placed = measured.withColumn("within", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
                                 - F.col("size"))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    left = F.floor(F.col("target")) - epochs * F.col("source_size") - F.col("offset") - F.col("within")
    return (placed.join(plan, placed["source"].eqNullSafe(plan["in_source"]) & (placed["slice"] == plan["in_slice"]))
            .select("doc_id", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size"))))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The mix itself: one row per document and epoch, with the columns of ``docs`` and ``epoch``.

    A document taken in part keeps only its first words, joined by one space.
    If ``docs`` has an ``epoch`` of its own, that one stays. Rows without an
    id are not in the mix.
    """
    taken = (mix_sources(docs, doc_id, text, source, **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("__id")).agg(F.max("size").alias("__size"), F.max("taken").alias("__taken")))
    passes = F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))
    words = F.col("__taken") - (F.col("__epoch") - 1) * F.col("__size")
    cut = F.array_join(F.slice(F.split(F.regexp_replace(text, f"^{SPACE}", ""), SPACE), F.lit(1),
                               words.cast("int")), " ")
    mixed = (docs.join(taken, docs[doc_id] == F.col("__id")).withColumn("__epoch", F.explode(passes))
             .withColumn(text, F.when(words >= F.col("__size"), F.col(text)).otherwise(cut)))
    epoch = [] if "epoch" in docs.columns else [F.col("__epoch").alias("epoch")]
    return mixed.select(*[F.col(c) for c in docs.columns], *epoch)
