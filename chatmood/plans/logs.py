"""Named queries over the service's text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmood.functions.text import is_blank
from chatmood.operators import logs as LG
from chatmood.operators.scoring import label_texts
from chatmood.plans import inputs as I
from chatmood.session import fresh_path


def _lines(spark, folder):
    return I.table(spark, folder, "log_lines")


def write_text_per_log(records: DataFrame, value: str, path: str) -> None:
    """One text file per log file, its records in order."""
    # A file name that cannot be null keeps the writer from sorting again, which would lose the order.
    (records.withColumn("file", F.coalesce("file", F.lit("")))
     .repartition("file").sortWithinPartitions("file", "record_no").select("file", value)
     .write.partitionBy("file").text(path))


def export_datasets(spark: SparkSession, folder: str) -> str:
    """Recover the chat of every log and write it as a table, as one CSV file
    and as one JSON array per log; returns the folder that holds them."""
    lines, base = _lines(spark, folder), fresh_path(spark, "recovered")
    LG.recover_dataset(lines).write.parquet(base + "/rows")
    LG.dataset_records(lines, spark.read.parquet(base + "/rows")).write.parquet(base + "/records")
    records = spark.read.parquet(base + "/records")
    write_text_per_log(records, "csv", base + "/csv")
    write_text_per_log(records.filter(F.col("json").isNotNull()), "json", base + "/json")
    return base


def recover_log_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Chat records recovered from producer send lines, exported as CSV and
    JSON per log file; returns the recovered rows."""
    return spark.read.parquet(export_datasets(spark, folder) + "/rows")


def export_log_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The exported CSV records of every log file, header first; a log without sends has only that."""
    return spark.read.parquet(export_datasets(spark, folder) + "/records").select("file", "record_no", "csv")


def messages_per_log(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return LG.messages_per_log(lines, LG.recover_dataset(lines))


def log_cadence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return LG.cadence_gaps(LG.activity_stamps(_lines(spark, folder)))


def log_mean_gap(spark: SparkSession, folder: str) -> DataFrame:
    return LG.mean_gap(LG.activity_stamps(_lines(spark, folder)))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LG.run_summary(_lines(spark, folder))


def throughput(spark: SparkSession, folder: str) -> DataFrame:
    return LG.throughput(LG.run_summary(_lines(spark, folder)))


def batch_log_labels(spark: SparkSession, folder: str) -> DataFrame:
    return LG.batch_table_rows(_lines(spark, folder))


def end_to_end_latency(spark: SparkSession, folder: str) -> DataFrame:
    return LG.end_to_end_latency(_lines(spark, folder))


def producer_issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return LG.producer_issue_summary(_lines(spark, folder))


def legacy_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Old job's printed final labels against this engine's labels.

    Printed rows are counted per (text, old label) first, so a text printed
    thousands of times joins its label as one row; distinct texts are
    labeled once.
    """
    rows = LG.batch_table_rows(_lines(spark, folder)).filter(~is_blank("message"))
    per_text = rows.groupBy("message", "legacy_final").agg(F.count(F.lit(1)).alias("_n"))
    texts = per_text.select("message").distinct()
    labeled = label_texts(texts, I.lexicon(spark, folder), ["message"]).select(
        "message", "final_sentiment")
    return (per_text.join(labeled, "message")
            .groupBy("legacy_final", "final_sentiment")
            .agg(F.sum("_n").alias("n")))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: sends logged by the producer against records landed."""
    sent = LG.recover_dataset(_lines(spark, folder)).filter(F.col("video_id") != "")
    landed = I.valid(spark, folder).filter(F.col("video_id").isNotNull() & (F.col("video_id") != ""))
    s = sent.groupBy("video_id").agg(F.count(F.lit(1)).alias("sent"))
    l = landed.groupBy("video_id").agg(F.count(F.lit(1)).alias("landed"))
    sp = sent.select("video_id", "message", "published_at").distinct()
    lp = landed.select("video_id", "message", "published_at").distinct()
    pairs = (sp.join(lp, ["video_id", "message", "published_at"])
             .groupBy("video_id").agg(F.count(F.lit(1)).alias("matched_pairs")))
    out = s.join(l, "video_id", "full").join(pairs, "video_id", "left")
    return out.select("video_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("sent", "landed", "matched_pairs")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_STAMPS_SQL = r"""
SELECT DISTINCT file, ts FROM (
  SELECT file, CASE
      WHEN file = 'producer.log' OR file LIKE '%/producer.log'
        THEN try_strptime(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1),
                          '%Y-%m-%d %H:%M:%S')
      WHEN file = 'spark.log' OR file LIKE '%/spark.log'
        THEN try_strptime(regexp_extract(line, '^INFO:__main__:([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})', 1),
                          '%Y-%m-%d %H:%M:%S.%f')
    END - INTERVAL 8 HOUR AS ts
  FROM log_lines)
WHERE ts IS NOT NULL
"""

LOG_MEAN_GAP_SQL = f"""
SELECT file, count(*) AS instants,
       round(((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / (count(*) - 1))::DECIMAL(38, 10), 2)::DOUBLE AS mean_gap_s
FROM ({_STAMPS_SQL}) GROUP BY file HAVING count(*) >= 2
"""

LOG_CADENCE_GAPS_SQL = f"""
SELECT file, CAST(gap_no AS INTEGER) AS gap_no, from_ts, to_ts,
       (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS gap_s
FROM (SELECT file, lag(ts) OVER (PARTITION BY file ORDER BY ts) AS from_ts, ts AS to_ts,
             row_number() OVER (PARTITION BY file ORDER BY ts) - 1 AS gap_no
      FROM ({_STAMPS_SQL}))
WHERE from_ts IS NOT NULL
"""

PRODUCER_ISSUE_SUMMARY_SQL = r"""
SELECT file, kind, count(*) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
  SELECT file,
         CASE WHEN NOT stamped THEN 'unstamped'
              WHEN level = 'INFO' AND starts_with(text, 'Sent to Kafka: ') THEN 'send'
              WHEN level = 'INFO' AND starts_with(text, 'Fetching live chat ID for video ID: ') THEN 'announce'
              WHEN level = 'WARNING' AND starts_with(text, 'Message skipped due to missing') THEN 'skipped_event'
              WHEN level = 'ERROR' AND starts_with(text, 'Missing or empty key') THEN 'missing_key'
              WHEN level = 'WARNING' AND starts_with(text, 'Invalid data skipped:') THEN 'invalid_skipped'
              WHEN level = 'ERROR' AND starts_with(text, 'Rate limit exceeded') THEN 'rate_limited'
              ELSE 'other' END AS kind,
         CASE WHEN stamped THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS ts
  FROM (SELECT file,
               regexp_full_match(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) - ([A-Z]+) - (.*)', 's') AS stamped,
               regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) - ([A-Z]+) - ', 1) AS stamp,
               regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) - ([A-Z]+) - ', 2) AS level,
               regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} - [A-Z]+ - (.*)$', 1, 's') AS text
        FROM log_lines WHERE file = 'producer.log' OR file LIKE '%/producer.log'))
GROUP BY file, kind
"""

_SENDS_SQL = r"""
SELECT file, try_strptime(substr(line, 1, 19), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ts
FROM log_lines
WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} - INFO - Sent to Kafka: .*', 's')
"""

MESSAGES_PER_LOG_SQL = f"""
SELECT f.file, coalesce(n, 0) AS messages
FROM (SELECT DISTINCT file FROM log_lines) f
LEFT JOIN (SELECT file, count(*) AS n FROM ({_SENDS_SQL}) GROUP BY file) s USING (file)
"""

RUN_SUMMARY_SQL = f"""
WITH runs AS (SELECT DISTINCT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run FROM log_lines),
sends AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run, count(*) AS messages,
                 min(ts) AS first_send, max(ts) AS last_send
          FROM ({_SENDS_SQL}) WHERE file = 'producer.log' OR file LIKE '%/producer.log' GROUP BY 1),
batches AS (SELECT regexp_extract(file, '^(.*)/[^/]*$', 1) AS run, count(*) AS batches,
                   min(ts) AS b0, max(ts) AS b1
            FROM ({_STAMPS_SQL}) WHERE file = 'spark.log' OR file LIKE '%/spark.log' GROUP BY 1)
SELECT run, coalesce(messages, 0) AS messages, first_send, last_send,
       (epoch_us(last_send) - epoch_us(first_send)) / 1e6 AS message_span_s,
       coalesce(batches, 0) AS batches, (epoch_us(b1) - epoch_us(b0)) / 1e6 AS batch_span_s,
       CASE WHEN batches >= 2 THEN round((((epoch_us(b1) - epoch_us(b0)) / 1e6) / (batches - 1))::DECIMAL(38, 10), 2)::DOUBLE END
         AS mean_batch_gap_s
FROM runs LEFT JOIN sends USING (run) LEFT JOIN batches USING (run)
"""

THROUGHPUT_SQL = f"""
SELECT run,
       CASE WHEN message_span_s IS NOT NULL AND message_span_s <> 0 THEN 60.0 * messages / message_span_s END
         AS messages_per_min,
       CASE WHEN batch_span_s IS NOT NULL AND batch_span_s <> 0 THEN 60.0 * batches / batch_span_s END
         AS batches_per_min
FROM ({RUN_SUMMARY_SQL})
"""
