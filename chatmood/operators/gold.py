"""Human sentiment judgements: consensus, disagreement and annotator quality.

Every step is a grouped aggregate. Per-annotator agreement uses the
identity "others = all judgements of the text minus the annotator's own",
so it needs per-text and per-(text, annotator) label counts, never a
self-join of judgements (which would emit all pairs of a busy text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmood.functions import labels as L


def counted_judgements(gold: DataFrame) -> DataFrame:
    """Judgements whose normalized label is one of the three labels."""
    return (gold.withColumn("label", L.normalize_label("label"))
            .filter(F.col("label").isNotNull()))


def _unique_top(pos: Column, neg: Column, neu: Column) -> tuple[Column, Column]:
    """The label with the most votes (null on a tie or with no votes) and the top count."""
    top = F.greatest(pos, neg, neu)
    hits = ((pos == top).cast("int") + (neg == top).cast("int") + (neu == top).cast("int"))
    label = (F.when((top <= 0) | (hits > 1), F.lit(None).cast("string"))
             .when(pos == top, F.lit(L.POSITIVE))
             .when(neg == top, F.lit(L.NEGATIVE))
             .otherwise(F.lit(L.NEUTRAL)))
    return label, top


def consensus(gold: DataFrame) -> DataFrame:
    """One row per exact message: vote counts, majority label, agreement."""
    c = counted_judgements(gold)
    agg = c.groupBy("message").agg(F.count(F.lit(1)).alias("judgements"),
                                   *[F.count_if(F.col("label") == l).alias(l) for l in L.LABELS])
    label, top = _unique_top(F.col("positive"), F.col("negative"), F.col("neutral"))
    return agg.select("message", "judgements", "positive", "negative", "neutral",
                      label.alias("label"), (top / F.col("judgements")).alias("agreement"))


def disagreements(gold: DataFrame) -> DataFrame:
    """Texts with two or more counted judgements carrying two or more labels."""
    agg = counted_judgements(gold).groupBy("message").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    return agg.filter((F.col("judgements") >= 2) & (F.size("labels") >= 2))


def annotator_agreement(gold: DataFrame) -> DataFrame:
    """Per annotator: judgements, those comparable with a unique majority of
    the other annotators of the text, and how many agreed with it."""
    c = counted_judgements(gold)
    counts = [F.count_if(F.col("label") == l).alias("own_" + l) for l in L.LABELS]
    per = c.groupBy("message", "annotator_id").agg(F.count(F.lit(1)).alias("own_n"), *counts)
    totals = per.groupBy("message").agg(*[F.sum("own_" + l).alias("all_" + l) for l in L.LABELS])
    both = per.join(totals, "message")
    others = {l: F.col("all_" + l) - F.col("own_" + l) for l in L.LABELS}
    label, _ = _unique_top(others[L.POSITIVE], others[L.NEGATIVE], others[L.NEUTRAL])
    agreed = (F.when(label == L.POSITIVE, F.col("own_positive"))
              .when(label == L.NEGATIVE, F.col("own_negative"))
              .when(label == L.NEUTRAL, F.col("own_neutral"))
              .otherwise(F.lit(0)))
    comparable = F.when(label.isNotNull(), F.col("own_n")).otherwise(F.lit(0))
    agg = both.groupBy("annotator_id").agg(
        F.sum("own_n").alias("judgements"), F.sum(comparable).alias("comparable"),
        F.sum(agreed).alias("agreed"))
    return agg.select("annotator_id", "judgements", "comparable", "agreed",
                      F.when(F.col("comparable") > 0, F.col("agreed") / F.col("comparable"))
                      .alias("agreement_rate"))
