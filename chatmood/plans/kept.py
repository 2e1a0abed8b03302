"""Named queries that keep the result store and answer from it."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.functions import labels as L
from chatmood.operators import decode as D
from chatmood.operators import kept as K
from chatmood.operators.scoring import scoring_lexicon
from chatmood.plans import inputs as I
from chatmood.session import checkpoint_root, fresh_path, written
from chatmood.sources.tables import CHAT_WIRE_SCHEMA

SOURCE_SCHEMA = "path STRING, size BIGINT, modified TIMESTAMP"


def backfill_result_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the chat day by day, newest first, into an empty result store.

    Per day: its valid records, the pairs it added and corrected, and the
    store's size and labels after it. Each load reads only its own day.
    """
    wire, lexicon, store = I.table(spark, folder, "chat_wire"), I.lexicon(spark, folder), fresh_path(spark, "kept")
    K.create_store(spark, store)
    lex = scoring_lexicon(lexicon)
    days = sorted((r[0] for r in wire.select(F.to_date("broker_ts")).distinct().collect()), reverse=True)
    records = []
    for day in days:
        of_day = wire.where((F.col("broker_ts") >= F.lit(str(day)).cast("timestamp"))
                            & (F.col("broker_ts") < F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp")))
        arrivals = written(K.arrivals_of(D.valid_records(D.decode_chat_wire(of_day))), "arrivals")
        K.refresh_store(store, arrivals, lexicon, str(day), lex)
        records.append((day, arrivals.agg(F.sum("copies")).first()[0] or 0))
    # One row per day, so the running totals need no partitions.
    so_far = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    loads = K.load_report(K.read_entries(spark, store)).withColumn("day", F.col("load").cast("date"))
    zero = F.lit(0).cast("long")
    return (spark.createDataFrame(records, "day date, records long").where("records > 0").join(loads, "day", "left")
            .select("day", "records", *[F.coalesce(c, zero).alias(c) for c in ("added", "replaced")],
                    *[F.coalesce(F.sum(c).over(so_far), zero).alias(name)
                      for c, name in [("added", "stored"), *zip(L.LABELS, L.LABELS)]]))


def landed_files(wire: DataFrame) -> set[tuple]:
    """Path, size and time of every landed file."""
    file = [F.col(f"_metadata.file_{part}") for part in ("path", "size", "modification_time")]
    return {tuple(r) for r in wire.select(*file).distinct().collect()}


def kept_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The stored rows of a folder's chat, from a store that is kept between calls.

    Only files that landed since the last call are read and enriched. Without
    a ``store`` path the store lives as long as the session. A store that holds
    files which have changed or gone is left alone and a new one begun.
    """
    lexicon, wire = I.lexicon(spark, folder), I.table(spark, folder, "chat_wire")
    words = lexicon.agg(F.sum(F.xxhash64(*lexicon.columns).cast("decimal(38,0)"))).first()[0]
    name = sha256(f"{folder} {words}".encode()).hexdigest()[:16]
    base, landed = store or os.path.join(checkpoint_root(spark), f"kept-{name}"), landed_files(wire)
    for n in count():
        path = f"{base}-{n}"
        spark.createDataFrame([], SOURCE_SCHEMA).write.mode("append").parquet(path + "/sources")
        known = {tuple(r) for r in spark.read.schema(SOURCE_SCHEMA).parquet(path + "/sources").collect()}
        if known <= landed:
            break
    K.create_store(spark, path + "/rows")
    if new := sorted(landed - known):
        records = spark.read.schema(CHAT_WIRE_SCHEMA).parquet(*[file for file, _, _ in new])
        arrivals = K.arrivals_of(D.valid_records(D.decode_records(records)))
        K.refresh_store(path + "/rows", arrivals, lexicon, uuid4().hex)
        spark.createDataFrame(new, SOURCE_SCHEMA).write.mode("append").parquet(path + "/sources")
    return K.read_rows(spark, path + "/rows")
