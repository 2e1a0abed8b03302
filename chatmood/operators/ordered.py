"""Order-dependent values without sorting a whole group in one task.

Both helpers cut each group's order into blocks (a coarse, monotone
function of the order: a line-number range, an hour). Rows are ordered only
inside their block; what a block needs from earlier blocks (the last value
seen, the number of rows before it) is read from a per-block summary,
which has one row per block and is the only thing ordered across the group.
A group as large as a third of the data is then spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def last_known(df: DataFrame, keys: list[str], order: list[str], block: Column,
               values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the last non-null value of its
    expression at or before the row (by ``order``) within ``keys``."""
    marked = df.withColumn("_blk", block)
    for name, expr in values.items():
        marked = marked.withColumn("_v_" + name, expr)
    order_struct = F.struct(*_cols(order))
    per_block = marked.groupBy(*keys, "_blk").agg(*[
        F.max(F.when(F.col("_v_" + n).isNotNull(), F.struct(order_struct.alias("o"),
                                                            F.col("_v_" + n).alias("v"))))
        .alias("_last_" + n) for n in values])
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", *[
        F.last(F.col("_last_" + n + ".v"), ignorenulls=True).over(wb).alias("_in_" + n) for n in values])
    # Rows whose key or block is unknown stay, so the keys are compared as values that may be null.
    on = [*keys, "_blk"]
    carry = carry.select(*[F.col(k).alias("_of_" + k) for k in on], *["_in_" + n for n in values])
    same = [marked[k].eqNullSafe(carry["_of_" + k]) for k in on]
    joined = marked.join(carry, same).drop(*["_of_" + k for k in on])
    wr = (Window.partitionBy(*keys, "_blk").orderBy(*_cols(order))
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for n in values:
        out = out.withColumn(n, F.coalesce(F.last("_v_" + n, ignorenulls=True).over(wr), F.col("_in_" + n)))
    return out.drop("_blk", *["_v_" + n for n in values], *["_in_" + n for n in values])


def ordered_lag(df: DataFrame, keys: list[str], order: str, block: Column) -> DataFrame:
    """Add ``_prev`` (the previous row's ``order`` value within ``keys``) and
    ``_pos`` (the row's 1-based position), for rows with distinct order values."""
    marked = df.withColumn("_blk", block)
    per_block = marked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("_max"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *keys, "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.lag("_max").over(wb).alias("_prev_block_max"))
    joined = marked.join(carry, [*keys, "_blk"])
    wr = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (joined
            .withColumn("_prev", F.coalesce(F.lag(order).over(wr), F.col("_prev_block_max")))
            .withColumn("_pos", F.col("_before") + F.row_number().over(wr))
            .drop("_blk", "_before", "_prev_block_max"))
