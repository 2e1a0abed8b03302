"""Word pairs that are used together more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjacent_pairs(tokens: Column) -> Column:
    """Each token of an array with its right neighbour."""
    return F.arrays_zip(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("first"),
                        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).alias("second"))


def word_pairs(texts: DataFrame, tokens: str) -> DataFrame:
    """Every pair of neighbours with its counts and the strength of its tie.

    The strength is the log-likelihood ratio of the pair against independent
    words (Dunning, Accurate Methods for the Statistics of Surprise and
    Coincidence, 1993), negative for pairs rarer than chance.
    """
    words = texts.select(F.filter(tokens, lambda t: t != "").alias("words"))
    pairs = (words.select(F.explode(adjacent_pairs(F.col("words"))).alias("p"))
             .groupBy("p.first", "p.second").agg(F.count("*").alias("pairs")))
    firsts = pairs.groupBy("first").agg(F.sum("pairs").alias("first_pairs"))
    seconds = pairs.groupBy("second").agg(F.sum("pairs").alias("second_pairs"))
    counted = pairs.join(firsts, "first").join(seconds, "second").withColumn("n", pairs.select(F.sum("pairs")).scalar())
    both, first, second, n = (F.col(c) for c in ("pairs", "first_pairs", "second_pairs", "n"))
    cells = [(both, first, second), (first - both, first, n - second), (second - both, n - first, second),
             (n - first - second + both, n - first, n - second)]
    surprise = sum(F.when(seen > 0, seen * F.log(seen.cast("double") * n / row / column)).otherwise(0.0)
                   for seen, row, column in cells)
    rarer = both.cast("double") * n < first.cast("double") * second
    return counted.select("first", "second", "pairs", "first_pairs", "second_pairs",
                          (2 * F.when(rarer, -surprise).otherwise(surprise)).alias("strength"))
