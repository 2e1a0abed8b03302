"""Decode and validate landed chat records.

The chat topic carries keyless UTF-8 JSON objects. Decoding is a pure
projection (``from_json`` with an explicit schema), so it runs map-side and
works the same in batch and streaming plans. Rejected records are kept with
a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatmood.functions.columns import computed_once
from chatmood.functions.text import is_blank
from chatmood.functions.time import parse_instant

CHAT_FIELDS = ("video_id", "author", "message", "published_at")

# A value is read as the first element of an array that ends with a marker
# object, so text after the record shows as a wrong number of elements.
RECORDS_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in CHAT_FIELDS] + [T.StructField("_end", T.IntegerType())]))

# Strict JSON: it has neither single-quoted text nor NaN.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REJECT_REASONS = ("malformed", "blank_author", "blank_message",
                  "blank_published_at", "bad_timestamp")

DECODED_COLUMNS = ("partition", "offset", "broker_ts", "video_id", "author", "message",
                   "published_at", "event_time", "reject_reason")


def parse_json(value: F.Column) -> F.Column:
    """The JSON text's record and, if nothing follows it, the marker."""
    return F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":1}]')), RECORDS_SCHEMA, JSON_OPTIONS)


def parsed_record(found: F.Column) -> F.Column:
    """Struct of the four chat fields plus ``malformed`` from a parsed JSON text."""
    rec, marker = F.get(found, F.lit(0)), F.get(found, F.lit(1))
    whole = (F.size(found) == 2) & rec.isNotNull() & (marker["_end"] == 1)
    malformed = ~F.coalesce(whole, F.lit(False))
    return F.struct(*[F.when(~malformed, rec[n]).alias(n) for n in CHAT_FIELDS],
                    malformed.alias("malformed"))


def decode_json_record(value: F.Column) -> F.Column:
    """Struct of the four chat fields plus ``malformed`` from a JSON text."""
    return parsed_record(parse_json(value))


def reject_reason(author: F.Column, message: F.Column, published_at: F.Column,
                  event_time: F.Column, malformed: F.Column | None = None) -> F.Column:
    """The first failed check, in order, or null for a valid record."""
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    if malformed is not None:
        chain = F.when(malformed, F.lit("malformed"))
    return (chain.when(is_blank(author), F.lit("blank_author"))
            .when(is_blank(message), F.lit("blank_message"))
            .when(is_blank(published_at), F.lit("blank_published_at"))
            .when(event_time.isNull(), F.lit("bad_timestamp")))


def decode_records(wire: DataFrame) -> DataFrame:
    """Decode every wire row (no dedup) into chat columns and a reject reason.

    Works on streaming DataFrames too; ``event_time`` is null for rejects.
    """
    found = wire.select("partition", "offset", "broker_ts",
                        computed_once(parse_json(F.col("value").cast("string"))).alias("found"))
    d = found.select("partition", "offset", "broker_ts", computed_once(parsed_record(F.col("found"))).alias("r"))
    parsed = parse_instant(F.col("r.published_at"))
    reason = reject_reason(F.col("r.author"), F.col("r.message"), F.col("r.published_at"),
                           parsed, F.col("r.malformed"))
    return d.select(
        "partition", "offset", "broker_ts",
        *[F.col("r." + n).alias(n) for n in CHAT_FIELDS],
        F.when(reason.isNull(), parsed).alias("event_time"),
        reason.alias("reject_reason"),
    ).select(*DECODED_COLUMNS)


def distinct_deliveries(records: DataFrame) -> DataFrame:
    """One row per (partition, offset): at-least-once landing repeats whole
    rows, so any copy stands for the record. Aggregated with map-side
    combining, so repeated runs collapse before the shuffle."""
    return records.dropDuplicates(["partition", "offset"])


def decode_chat_wire(wire: DataFrame) -> DataFrame:
    """Every landed record once, decoded and validated.

    The dedup runs on the raw rows and decoding after it, so JSON is parsed
    once per record (not per delivered copy) and spread over the shuffle
    partitions rather than over however many splits the landed files have.
    """
    return decode_records(distinct_deliveries(wire))


def valid_records(decoded: DataFrame) -> DataFrame:
    """Decoded records that passed every check."""
    return decoded.filter(F.col("reject_reason").isNull())


def rejected_records(decoded: DataFrame) -> DataFrame:
    """The quarantine: decoded records with a reject reason."""
    return decoded.filter(F.col("reject_reason").isNotNull())
