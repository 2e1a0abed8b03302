"""Deterministic dedup: keep the first arrival of each key.

The survivor is chosen with ``min`` over a struct whose leading fields are
the arrival order (broker time, partition, offset) and whose trailing
fields are carried along. ``min`` has a map-side partial form, so a hot key
(one text sent a million times) collapses to one row per map task before
the shuffle instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("broker_ts", "partition", "offset")


def first_arrival(df: DataFrame, keys: list[str], carry: list[str],
                  order: tuple = ARRIVAL_ORDER, count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the earliest row by ``order`` with ``carry``
    columns, optionally with the number of rows merged into it."""
    fields = list(dict.fromkeys([*order, *carry]))
    aggs = [F.min(F.struct(*fields)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_first." + c).alias(c) for c in fields if c not in keys]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)
