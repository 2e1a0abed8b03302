"""Shared inputs of the named queries, built lazily from a table folder.

Each function returns a DataFrame plan; nothing is computed until an
action runs, so Catalyst prunes columns and pushes filters through them
into the Parquet scans of the query that uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatmood.operators import decode as D
from chatmood.operators import enrich as E
from chatmood.sources.tables import read_table
from chatmood.session import apply_defaults


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, folder, name)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed chat record once, decoded and validated."""
    return D.decode_chat_wire(table(spark, folder, "chat_wire"))


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records, each (partition, offset) once."""
    return D.valid_records(decoded(spark, folder))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "lexicon")


def valid_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records as delivered, some of them twice.

    For jobs that keep one row per text or per (video, text): they drop
    repeated deliveries on the way, so the raw records need no shuffle.
    """
    return D.valid_records(D.decode_records(table(spark, folder, "chat_wire")))


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows before scoring: each (video, text) as it first arrived."""
    return E.first_arrivals_by_video(valid_deliveries(spark, folder)).drop("broker_ts")


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows: per-video enrichment of first arrivals."""
    return E.enrich_by_video(valid_deliveries(spark, folder), lexicon(spark, folder))
