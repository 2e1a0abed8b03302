"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmood.session import checkpoint_root


def toward_minimum(links: DataFrame) -> DataFrame:
    """Join every link's head with the head's smallest neighbour, itself included."""
    least = links.groupBy("src").agg(F.min("dst").alias("least")).withColumn("least", F.least("src", "least"))
    return links.join(least, "src")


def large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (toward_minimum(both).where("dst > src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    joined = toward_minimum(down)
    return (joined.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
            .where("src <> dst").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); component is its smallest node.

    Links of a node with itself are ignored. Each round is written to the
    checkpoint folder, so a lost executor repeats one round at most. The
    rounds end when the links no longer change.
    """
    checkpoint_root(links.sparkSession)
    state = links.where("src <> dst").select("src", "dst").checkpoint()
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if now[0] == 0 or now == before:
            return state.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state, before = small_star(large_star(state)).checkpoint(), now
