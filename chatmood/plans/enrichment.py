"""Named queries of the decode-and-enrich path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.operators import decode as D
from chatmood.operators import enrich as E
from chatmood.operators.phrases import word_pairs
from chatmood.plans import inputs as I
from chatmood.session import fresh_path
from chatmood.sources.landed import read_enriched


def decode_chat_wire(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record once, decoded, validated and given a reject
    reason. The decoded table is written once; the quarantine of rejects is
    a filtered copy of it, so the JSON is parsed a single time."""
    base = fresh_path(spark, "decoded")
    I.decoded(spark, folder).write.mode("overwrite").parquet(base + "/records")
    decoded = spark.read.parquet(base + "/records")
    D.rejected_records(decoded).write.mode("overwrite").parquet(base + "/quarantine")
    return decoded


def clean_chat_text(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaned forms and the tokens of each distinct valid text."""
    return E.clean_chat_text(I.valid_deliveries(spark, folder))


def chat_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of neighbouring words in distinct valid texts, with how strongly they belong together."""
    return word_pairs(E.clean_chat_text(I.valid_deliveries(spark, folder)), "tokens")


def valence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Valence score and label of each distinct valid text."""
    scored = E.score_distinct_texts(I.valid_deliveries(spark, folder), I.lexicon(spark, folder), scorers=("valence",))
    return scored.select("message", "valence_score", "valence_sentiment")


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity score and label of each distinct valid text."""
    scored = E.score_distinct_texts(I.valid_deliveries(spark, folder), I.lexicon(spark, folder), scorers=("polarity",))
    return scored.select("message", "polarity_score", "polarity_sentiment")


def enrich_chat_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """Batch backfill: stored rows written as a table and read back."""
    path = fresh_path(spark, "stored")
    I.stored(spark, folder).write.mode("overwrite").parquet(path)
    return read_enriched(spark, path)


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of each exact text across videos, with its copies."""
    return E.distinct_messages(I.valid(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per video and reason, with their share of the
    video's decoded records."""
    decoded = I.decoded(spark, folder)
    per = decoded.groupBy("video_id", "reject_reason").agg(F.count(F.lit(1)).alias("records"))
    video_total = F.sum("records").over(Window.partitionBy("video_id"))
    return (per.withColumn("share", F.col("records") / video_total)
            .filter(F.col("reject_reason").isNotNull())
            .select("video_id", "reject_reason", "records", "share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what the queries return.

# Characters that make a value blank: Unicode White_Space plus U+001C-U+001F.
BLANK_CLASS_SQL = (r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                   r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
# A real ISO 8601 instant: 0-6 fraction digits, Z or an offset up to 18 hours.
ISO_INSTANT_SQL = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                   r"(\.[0-9]{1,6})?(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)")


def _blank_sql(col: str) -> str:
    return f"({col} IS NULL OR regexp_matches({col}, '^{BLANK_CLASS_SQL}*$'))"


DECODED_RECORDS_SQL = f"""
SELECT "partition", "offset", broker_ts, video_id, author, message, published_at,
       CASE WHEN reject_reason IS NULL
            THEN timezone('UTC', try_cast(published_at AS TIMESTAMPTZ)) END AS event_time,
       reject_reason
FROM (
  SELECT *, CASE
      WHEN malformed THEN 'malformed'
      WHEN {_blank_sql('author')} THEN 'blank_author'
      WHEN {_blank_sql('message')} THEN 'blank_message'
      WHEN {_blank_sql('published_at')} THEN 'blank_published_at'
      WHEN NOT regexp_full_match(published_at, '{ISO_INSTANT_SQL}')
           OR try_cast(published_at AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
    END AS reject_reason
  FROM (
    SELECT "partition", "offset", broker_ts, o IS NULL AS malformed,
           o->>'video_id' AS video_id, o->>'author' AS author,
           o->>'message' AS message, o->>'published_at' AS published_at
    FROM (
      SELECT "partition", "offset", broker_ts,
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN decode(value)::JSON END AS o
      FROM (SELECT DISTINCT "partition", "offset", broker_ts, value FROM chat_wire)
    )
  )
)
"""

VALID_RECORDS_SQL = f"SELECT * FROM ({DECODED_RECORDS_SQL}) WHERE reject_reason IS NULL"

REJECT_SUMMARY_SQL = f"""
SELECT video_id, reject_reason, records, records / total AS share
FROM (SELECT video_id, reject_reason, count(*) AS records,
             sum(count(*)) OVER (PARTITION BY video_id) AS total
      FROM ({DECODED_RECORDS_SQL}) GROUP BY video_id, reject_reason)
WHERE reject_reason IS NOT NULL
"""

DISTINCT_MESSAGES_SQL = f"""
SELECT message, "partition", "offset", video_id, author, event_time, copies
FROM (SELECT *, row_number() OVER (PARTITION BY message ORDER BY broker_ts, "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY message) AS copies
      FROM ({VALID_RECORDS_SQL}))
WHERE rn = 1
"""
