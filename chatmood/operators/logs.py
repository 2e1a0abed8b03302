"""Mining the service's text logs: recovered datasets, cadence and batch tables.

Lines arrive as (file, line_no, line). Classification and field extraction
are anchored regular expressions (projections). Per-file context (the
video announced earlier in a producer log, the batch a table row belongs
to) comes from per-file aggregates or from values carried forward in
blocks of lines, so no file is ordered whole in one task.

Send payloads are Python dict literals, not JSON. Those without escapes read as
JSON with either quote; a small literal parser reads the rest. None is evaluated.
"""

from __future__ import annotations

import codecs
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from chatmood.functions.time import local_stamp, parse_instant, seconds_between
from chatmood.operators.ordered import last_known, ordered_lag

STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
BATCH_STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A producer line: stamp, level, text.
PRODUCER_LINE = r"(?s)^(" + STAMP + r") - ([A-Z]+) - (.*)$"
SEND_LINE = r"(?s)^(" + STAMP + r") - INFO - Sent to Kafka: (.*)$"
ANNOUNCE_LINE = r"^" + STAMP + r" - INFO - Fetching live chat ID for video ID: ([A-Za-z0-9_-]+)$"
BATCH_LINE = r"^INFO:__main__:([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6})"
# Lines per block when carrying context forward through a log file.
LINE_BLOCK = 100_000
# A printed table row: the message, then four cells split at the last five pipes.
TABLE_ROW = r"(?s)^\|(.*)\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|[^|]*$"

# Producer line kinds: (kind, level, text prefix).
PRODUCER_KINDS = (
    ("send", "INFO", "Sent to Kafka: "),
    ("announce", "INFO", "Fetching live chat ID for video ID: "),
    ("skipped_event", "WARNING", "Message skipped due to missing"),
    ("missing_key", "ERROR", "Missing or empty key"),
    ("invalid_skipped", "WARNING", "Invalid data skipped:"),
    ("rate_limited", "ERROR", "Rate limit exceeded"),
)

CHAT_KEYS = ("author", "message", "published_at")


def is_producer_log(file: Column) -> Column:
    return (file == "producer.log") | file.endswith("/producer.log")


def is_batch_log(file: Column) -> Column:
    return (file == "spark.log") | file.endswith("/spark.log")


def run_of(file: Column) -> Column:
    """The run a log belongs to: the file name up to its last slash."""
    return F.regexp_extract(file, r"^(.*)/[^/]*$", 1)


# ---------------------------------------------------------------- payloads

_STRING = re.compile(r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\"""", re.S)
_WS = re.compile(r"[ \t\r\n]*")


# One escape sequence of a Python string literal; a backslash before any other character stands for itself.
_ESCAPE = re.compile(r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|N\{[^}]*\}|[0-7]{1,3}|[xuUN]|[\\'\"abfnrtv]|\n)")


def _unescape(body: str) -> str:
    """Decode Python string escapes; all other text passes unchanged.

    Half of a surrogate pair is not a character and becomes U+FFFD.
    """
    text = _ESCAPE.sub(lambda m: codecs.decode(m[0], "unicode_escape"), body)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def parse_dict_literal(text: str | None) -> dict | None:
    """A dict literal whose keys and values are all string literals, or None."""
    if text is None:
        return None
    pos = _WS.match(text, 0).end()
    if not text.startswith("{", pos):
        return None
    pos = _WS.match(text, pos + 1).end()
    out: dict = {}
    if text.startswith("}", pos):
        pos += 1
    else:
        while True:
            pair = []
            for sep in (":", None):
                m = _STRING.match(text, pos)
                if not m:
                    return None
                try:
                    pair.append(_unescape(m.group(0)[1:-1]))
                except (UnicodeDecodeError, ValueError):
                    return None
                pos = _WS.match(text, m.end()).end()
                if sep:
                    if not text.startswith(sep, pos):
                        return None
                    pos = _WS.match(text, pos + 1).end()
            out[pair[0]] = pair[1]
            if text.startswith(",", pos):
                pos = _WS.match(text, pos + 1).end()
                if text.startswith("}", pos):
                    pos += 1
                    break
                continue
            if text.startswith("}", pos):
                pos += 1
                break
            return None
    return out if _WS.match(text, pos).end() == len(text) else None


PAYLOAD_TYPE = StructType([StructField(k, StringType()) for k in CHAT_KEYS])


# A dict of string literals without a backslash, as most payloads are.
_PLAIN_STRING = r"""(?:'[^'\\\n]*+'|"[^"\\\n]*+")"""
_PLAIN_PAIR = f"{_PLAIN_STRING}: {_PLAIN_STRING}"
PLAIN_PAYLOAD = rf"\A\{{{_PLAIN_PAIR}(?:, {_PLAIN_PAIR})*+\}}\z"


def read_payload(payload: Column) -> Column:
    """author, message and published_at of a send payload; empty strings
    when a key is absent, all three empty when the payload is not a dict
    literal of strings."""
    plain = F.coalesce(payload.rlike(PLAIN_PAYLOAD), F.lit(False))
    record = F.from_json(payload, PAYLOAD_TYPE, {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"})
    # Only payloads with escapes or other oddities travel to Python.
    odd = parse_payload(F.when(~plain, payload))
    return F.struct(*[F.when(plain, F.coalesce(record[k], F.lit(""))).otherwise(odd[k]).alias(k) for k in CHAT_KEYS])


@F.pandas_udf(PAYLOAD_TYPE)
def parse_payload(payloads: pd.Series) -> pd.DataFrame:
    rows = []
    for p in payloads:
        d = parse_dict_literal(p)
        rows.append(tuple("" if d is None else d.get(k, "") for k in CHAT_KEYS))
    return pd.DataFrame(rows, columns=list(CHAT_KEYS))


# ---------------------------------------------------------------- datasets

def announced_videos(lines: DataFrame) -> DataFrame:
    """Per file: the first video announcement and its line number."""
    ann = (lines.select("file", "line_no", F.regexp_extract("line", ANNOUNCE_LINE, 1).alias("_id"))
           .filter(F.col("_id") != ""))
    first = ann.groupBy("file").agg(F.min(F.struct("line_no", "_id")).alias("_a"))
    return first.select("file", F.col("_a.line_no").alias("_ann_line"), F.col("_a._id").alias("_ann_id"))


def send_lines(lines: DataFrame) -> DataFrame:
    """Send lines with their stamp text and payload."""
    return (lines.filter(F.col("line").rlike(SEND_LINE))
            .select("file", "line_no",
                    F.regexp_extract("line", SEND_LINE, 1).alias("stamp"),
                    F.regexp_extract("line", SEND_LINE, 2).alias("payload")))


def recover_dataset(lines: DataFrame, with_stamp: bool = False) -> DataFrame:
    """One chat record per send line, tagged with the video announced first
    in the same file at or before it (empty before any announcement).

    The announcement is reduced to one row per file and joined back, so no
    window over a file's lines is needed.
    """
    sends = send_lines(lines)
    joined = sends.join(announced_videos(lines), "file", "left")
    vid = F.when(F.col("_ann_line") <= F.col("line_no"), F.col("_ann_id")).otherwise(F.lit(""))
    rec = read_payload(F.col("payload"))
    cols = ["file", "line_no", vid.alias("video_id"),
            rec["author"].alias("author"), rec["message"].alias("message"),
            rec["published_at"].alias("published_at")]
    if with_stamp:
        cols.append(local_stamp(F.col("stamp"), STAMP_PATTERN).alias("sent_at"))
    return joined.select(*cols)


def messages_per_log(lines: DataFrame, dataset: DataFrame) -> DataFrame:
    """Recovered records per log file, zero for files without sends."""
    files = lines.select("file").distinct()
    counts = dataset.groupBy("file").agg(F.count(F.lit(1)).alias("messages"))
    return (files.join(counts, "file", "left")
            .select("file", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))


def csv_value(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)


def dataset_records(lines: DataFrame, dataset: DataFrame) -> DataFrame:
    """(file, record_no, csv, json): each log's dataset as text, record by record.

    Record 0 is the CSV header. The ``json`` pieces of a log, in order, make
    one array; the header has none unless nothing was sent.
    """
    fields = ["video_id", *CHAT_KEYS]
    placed = ordered_lag(dataset, ["file"], "line_no", F.floor(F.col("line_no") / F.lit(LINE_BLOCK)))
    counts = messages_per_log(lines, dataset)
    header = counts.select("file", F.lit(0).cast("long").alias("record_no"), F.lit(",".join(fields)).alias("csv"),
                           F.when(F.col("messages") == 0, "[]").alias("json"))
    record = F.concat(F.when(F.col("_pos") == 1, "[").otherwise(","), F.to_json(F.struct(*fields)),
                      F.when(F.col("_pos") == F.col("messages"), "]").otherwise(""))
    return header.unionByName(placed.join(counts, "file").select(
        "file", F.col("_pos").cast("long").alias("record_no"),
        F.concat_ws(",", *[csv_value(F.col(c)) for c in fields]).alias("csv"), record.alias("json")))


# ---------------------------------------------------------------- cadence

def activity_stamps(lines: DataFrame) -> DataFrame:
    """Distinct activity instants per file: every stamped line of a producer
    log, every batch stamp of a batch log (local time at +08:00)."""
    producer = F.when(is_producer_log(F.col("file")) & F.col("line").rlike("^" + STAMP),
                      local_stamp(F.substring("line", 1, 19), STAMP_PATTERN))
    batch = F.when(is_batch_log(F.col("file")),
                   local_stamp(F.regexp_extract("line", BATCH_LINE, 1), BATCH_STAMP_PATTERN))
    ts = F.coalesce(producer, batch)
    return lines.select("file", ts.alias("ts")).filter(F.col("ts").isNotNull()).distinct()


def cadence_gaps(stamps: DataFrame) -> DataFrame:
    """Seconds between consecutive distinct instants of each file.

    The previous instant comes from an hour-blocked lag, so a long file is
    ordered hour by hour rather than in one task.
    """
    hour = F.floor(F.unix_seconds("ts") / F.lit(3600))
    g = ordered_lag(stamps, ["file"], "ts", hour)
    return (g.filter(F.col("_prev").isNotNull())
            .select("file", (F.col("_pos") - 1).cast("int").alias("gap_no"),
                    F.col("_prev").alias("from_ts"), F.col("ts").alias("to_ts"),
                    seconds_between("_prev", "ts").alias("gap_s")))


def mean_gap(stamps: DataFrame) -> DataFrame:
    """Per file with two or more instants: their number and mean gap,
    (last - first) / (n - 1), which needs no sort."""
    agg = stamps.groupBy("file").agg(F.count(F.lit(1)).alias("instants"),
                                     F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    return (agg.filter(F.col("instants") >= 2)
            .select("file", "instants",
                    F.round(seconds_between("_first", "_last") / (F.col("instants") - 1), 2)
                    .alias("mean_gap_s")))


# ---------------------------------------------------------------- batch tables

def batch_table_rows(lines: DataFrame) -> DataFrame:
    """Rows of the tables printed after each batch stamp in batch logs.

    A batch's table runs from its stamp line to the next blank or stamp
    line; its first pipe line is the header. The last stamp and blank line
    before each line are carried forward in blocks of line numbers, so a
    long log is never ordered in one task.
    """
    logs = lines.filter(is_batch_log(F.col("file")))
    stamp_text = F.regexp_extract("line", BATCH_LINE, 1)
    is_stamp = F.col("line").rlike(BATCH_LINE)
    stamp = F.when(is_stamp, F.struct(F.col("line_no").alias("line_no"),
                                      local_stamp(stamp_text, BATCH_STAMP_PATTERN).alias("ts")))
    blank = F.when(F.trim(F.col("line")) == "", F.col("line_no"))
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    ctx = (last_known(logs, ["file"], ["line_no"], block, {"_stamp": stamp, "_blank": blank})
           .withColumn("_batch", F.col("_stamp.line_no"))
           .withColumn("batch_ts", F.col("_stamp.ts")))
    pipes = ctx.filter(F.col("line").startswith("|") & F.col("_batch").isNotNull()
                       & (F.col("_blank").isNull() | (F.col("_blank") < F.col("_batch"))))
    bw = Window.partitionBy("file", "_batch").orderBy("line_no")
    numbered = pipes.withColumn("_k", F.row_number().over(bw))
    rows = numbered.filter(F.col("_k") > 1)

    def cell(i):
        return F.when(F.col("line").rlike(TABLE_ROW), F.regexp_extract("line", TABLE_ROW, i))

    return rows.select(
        "file", "line_no", "batch_ts", (F.col("_k") - 1).cast("int").alias("row_no"),
        F.regexp_replace(cell(1), r" +$", "").alias("message"),
        F.trim(cell(2)).alias("legacy_valence"), F.trim(cell(3)).alias("legacy_polarity"),
        F.trim(cell(4)).alias("legacy_match"), F.trim(cell(5)).alias("legacy_final"))


# ---------------------------------------------------------------- producer health

def producer_line_kinds(lines: DataFrame) -> DataFrame:
    """Each producer-log line with its kind and stamp."""
    logs = lines.filter(is_producer_log(F.col("file")))
    m = F.col("line").rlike(PRODUCER_LINE)
    level = F.regexp_extract("line", PRODUCER_LINE, 2)
    text = F.regexp_extract("line", PRODUCER_LINE, 3)
    kind = F.when(~m, F.lit("unstamped"))
    for name, lvl, prefix in PRODUCER_KINDS:
        kind = kind.when((level == lvl) & text.startswith(prefix), F.lit(name))
    kind = kind.otherwise(F.lit("other"))
    ts = F.when(m, local_stamp(F.regexp_extract("line", PRODUCER_LINE, 1), STAMP_PATTERN))
    return logs.select("file", "line_no", kind.alias("kind"), ts.alias("ts"))


def producer_issue_summary(lines: DataFrame) -> DataFrame:
    """Lines per producer log and kind, with first and last stamps."""
    return producer_line_kinds(lines).groupBy("file", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


# ---------------------------------------------------------------- runs

def run_summary(lines: DataFrame) -> DataFrame:
    """Per run: sends and their span, batches and their span and cadence."""
    runs = lines.select(run_of(F.col("file")).alias("run")).distinct()
    sends = (recover_dataset(lines.filter(is_producer_log(F.col("file"))), with_stamp=True)
             .groupBy(run_of(F.col("file")).alias("run"))
             .agg(F.count(F.lit(1)).alias("messages"), F.min("sent_at").alias("first_send"),
                  F.max("sent_at").alias("last_send")))
    batch_stamps = activity_stamps(lines.filter(is_batch_log(F.col("file"))))
    batches = (batch_stamps.groupBy(run_of(F.col("file")).alias("run"))
               .agg(F.count(F.lit(1)).alias("batches"), F.min("ts").alias("_b0"),
                    F.max("ts").alias("_b1")))
    out = runs.join(sends, "run", "left").join(batches, "run", "left")
    nb = F.coalesce("batches", F.lit(0))
    span = seconds_between("_b0", "_b1")
    return out.select(
        "run", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        "first_send", "last_send", seconds_between("first_send", "last_send").alias("message_span_s"),
        nb.cast("long").alias("batches"), span.alias("batch_span_s"),
        F.when(nb >= 2, F.round(span / (nb - 1), 2)).alias("mean_batch_gap_s"))


def throughput(summary: DataFrame) -> DataFrame:
    """Messages and batches per minute of each run."""
    def rate(n, span):
        return F.when(F.col(span).isNotNull() & (F.col(span) != 0), F.lit(60.0) * F.col(n) / F.col(span))
    return summary.select("run", rate("messages", "message_span_s").alias("messages_per_min"),
                          rate("batches", "batch_span_s").alias("batches_per_min"))


def end_to_end_latency(lines: DataFrame) -> DataFrame:
    """Per run: time from a message's publication to the commit of the
    batch that printed it.

    An as-of match: a batch row takes the latest send of the same run and
    text published at or before the batch time. Sends and rows are merged
    into one stream per (run, text), ordered by time with sends first at a
    tie, and the last send time is carried forward hour block by hour
    block; no pairs are formed and no (run, text) is sorted in one task.
    """
    rows = batch_table_rows(lines).select(
        run_of(F.col("file")).alias("run"), F.col("message").alias("_m"),
        F.col("batch_ts").alias("_t"), F.lit(1).alias("_kind"), F.col("line_no").alias("_line"))
    sends = recover_dataset(lines.filter(is_producer_log(F.col("file"))))
    pub = parse_instant(F.col("published_at"))
    sends = sends.select(run_of(F.col("file")).alias("run"),
                         F.regexp_replace("message", r" +$", "").alias("_m"),
                         pub.alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("long").alias("_line")).filter(F.col("_t").isNotNull())
    both = rows.unionByName(sends)
    hour = F.floor(F.unix_seconds("_t") / F.lit(3600))
    carried = last_known(both, ["run", "_m"], ["_t", "_kind"], hour,
                         {"_send": F.when((F.col("_kind") == 0) & F.col("_m").isNotNull(), F.col("_t"))})
    matched = (carried.filter(F.col("_kind") == 1)
               .withColumn("_lat", seconds_between("_send", "_t")))
    all_runs = rows.select("run").distinct()
    agg = matched.groupBy("run").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_send").alias("matched"),
        F.avg("_lat").alias("mean_latency_s"), F.max("_lat").alias("max_latency_s"))
    return all_runs.join(agg, "run", "left").select(
        "run", "rows", "matched", "mean_latency_s", "max_latency_s")
