"""Turns of conversations in order, however long a conversation is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmood.session import checkpoint_root


def conversation_key(conversation: str | Column) -> Column:
    """The conversation id wrapped in a struct, so that rows without an id join and group like any other."""
    return F.struct(F.col(conversation).alias("id") if isinstance(conversation, str) else conversation.alias("id"))


def numbered(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 1) of every row within its ``conv``, in the given order, nulls first.

    The whole table is sorted once in ranges, so a conversation of any length
    is a run of neighbouring partitions. Each part of it then learns how many
    rows the parts before it have. Rows that are equal in all columns are told
    apart by their place in the input. The result is written to the checkpoint
    folder, because ranges may be cut differently when they are computed again.
    """
    checkpoint_root(turns.sparkSession)
    keys = ["conv", *order, "_row"]
    placed = (turns.withColumn("_row", F.monotonically_increasing_id())
              .repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
              .withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("conv").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("conv", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
             .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    return (placed.join(parts, ["conv", "_part"])
            .withColumn("position", F.col("_before") + F.col("_place") - F.col("_first") + 1)
            .drop("_part", "_place", "_first", "_before"))
