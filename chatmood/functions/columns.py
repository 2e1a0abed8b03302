"""Helpers for columns that are dear to compute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(c: Column) -> Column:
    """``c``, computed once per row however many later columns and filters read it.

    Spark copies a plain expression into each place that reads it; it never
    copies what comes out of an explode.
    """
    return F.explode(F.array(c))
