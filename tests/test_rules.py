"""Hand-written cases for the text, time and label rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.functions import text as TX
from chatmood.functions.time import localize_time, parse_instant
from chatmood.operators import decode as D
from chatmood.operators.dedup import first_arrival
from chatmood.operators.reports import gap_sessions
from chatmood.operators.scoring import label_texts
from conftest import rows

LEXICON = [("love", "3.0", "0.60"), ("good", "2.0", "0.60"), ("bad", "-2.0", "-0.60"),
           ("great", "3.0", "0.75"), ("boring", "-1.5", "-0.80"), ("awful", "-2.5", "-0.90"),
           ("long", None, "-0.10"), ("first", None, "0.20"), ("😂", "2.0", None), ("happy", "2.5", "0.75")]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(
        LEXICON, "word string, valence string, polarity string").select(
        "word", F.col("valence").cast("decimal(3,1)").alias("valence"),
        F.col("polarity").cast("decimal(3,2)").alias("polarity"))


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize("text,valence,polarity", [
    ("Café_1😂", "café😂", "caf_"),
    ("good,bad", "goodbad", "goodbad"),
    ("HTTP://A.B", "httpab", "httpab"),
    ("me@site.com", "mecom", "mecom"),
    ("see https://x.y/z?q=1 now", "see  now", "see  now"),
    ("@mod_1 hi", " hi", " hi"),
    ("“quote” ❤ ヒ", "quote  ", "quote  "),
])
def test_cleaners(spark, text, valence, polarity):
    assert one(spark, TX.clean_for_valence("s"), text) == valence
    assert one(spark, TX.clean_for_polarity("s"), text) == polarity


def test_tokens_keep_empty_edges_and_stop_words_keep_repeats(spark):
    assert one(spark, TX.tokenize("s"), " a b ") == ["", "a", "b", ""]
    assert one(spark, TX.tokenize("s"), "") == [""]
    toks = F.array(*[F.lit(t) for t in ["not", "good", "good", "dont"]])
    assert one(spark, TX.remove_stop_words(toks), "x") == ["good", "good", "dont"]
    assert len(TX.default_stop_words()) == 181


@pytest.mark.parametrize("value,blank", [
    (None, True), ("", True), (" \t\n", True), ("　", True), ("\x1c\x1f", True),
    ("​", False), ("a", False), (" a ", False)])
def test_blank(spark, value, blank):
    assert one(spark, TX.is_blank("s"), value) is blank


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T20:00:00.5Z", "2024-01-02T04:00:00.500000+08:00"),
    ("2024-01-01T20:00:00.000Z", "2024-01-02T04:00:00+08:00"),
    ("2024-01-01T08:00:00.007179+08:00", "2024-01-01T08:00:00.007179+08:00"),
    ("2024-02-30T08:00:00Z", None),
    ("2024-01-01 08:00:00Z", None),
    ("2024-01-01T08:00:00.1234567Z", None),
    (" 2024-01-01T08:00:00Z", None),
])
def test_parse_and_localize(spark, text, expected):
    assert one(spark, localize_time(parse_instant("s")), text) == expected


@pytest.mark.parametrize("score,label", [(0.05, "positive"), (0.0499, "neutral"), (-0.05, "negative")])
def test_valence_threshold(spark, score, label):
    assert one(spark, L.valence_label("s"), score, "s double") == label


def test_fusion_table(spark):
    cells = [(a, b) for a in L.LABELS for b in L.LABELS] + [(None, None)]
    df = spark.createDataFrame(cells, "a string, b string")
    got = {(r.a, r.b): (r.f, r.m) for r in df.select(
        "a", "b", L.fuse_sentiment("a", "b").alias("f"), L.sentiment_match("a", "b").alias("m")).collect()}
    assert got[("negative", "positive")] == ("negative", "False")
    assert got[("neutral", "positive")] == ("positive", "False")
    assert got[("positive", "neutral")] == ("positive", "False")
    assert got[("neutral", "neutral")] == ("neutral", "True")
    assert got[(None, None)] == ("neutral", "False")
    assert all(v[0] == "negative" for k, v in got.items() if "negative" in k)


@pytest.mark.parametrize("message,valence,polarity,final", [
    ("I love this stream", "positive", "positive", "positive"),
    ("not good", "negative", "positive", "negative"),
    ("not bad at all", "positive", "negative", "negative"),
    ("good start but awful ending", "negative", "negative", "negative"),
    ("😂😂", "positive", "neutral", "positive"),
    ("never boring", "positive", "positive", "positive"),
    ("first time here", "neutral", "positive", "positive"),
    ("good bad", "neutral", "neutral", "neutral"),
    ("12345", "neutral", "neutral", "neutral"),
])
def test_scoring_examples(spark, lexicon, message, valence, polarity, final):
    df = spark.createDataFrame([(message,)], "message string")
    r = label_texts(df, lexicon, ["message"]).first()
    assert (r.valence_sentiment, r.polarity_sentiment, r.final_sentiment) == (valence, polarity, final)
    assert -1 <= r.valence_score <= 1 and -1 <= r.polarity_score <= 1


def test_polarity_exact_zero_is_neutral(spark, lexicon):
    r = label_texts(spark.createDataFrame([("good bad",)], "message string"), lexicon, ["message"]).first()
    assert r.polarity_score == 0.0 and r.polarity_sentiment == "neutral"


def test_booster_negator_and_but(spark, lexicon):
    df = spark.createDataFrame([("very happy",), ("really not very happy",), ("happy but happy",)],
                               "message string")
    got = {r.message: r.valence_score for r in label_texts(df, lexicon, ["message"]).collect()}
    s1 = 2.5 + 0.293
    s2 = (2.5 + 0.293 + 0.293 * 0.9) * -0.74
    s3 = 2.5 * 0.5 + 2.5 * 1.5
    for text, s in (("very happy", s1), ("really not very happy", s2), ("happy but happy", s3)):
        assert got[text] == pytest.approx(round(s / (s * s + 15) ** 0.5, 4), abs=1e-4)


def test_decode_reasons_in_order(spark):
    values = ['{"author": " ", "message": " ", "published_at": "x"}',
              '{"author": "a", "message": "\\t", "published_at": "2024-01-01T00:00:00Z"}',
              '{"author": "a", "message": "m", "published_at": ""}',
              '{"author": "a", "message": "m", "published_at": "2024-13-01T00:00:00Z"}',
              "{'author': 'a'}", '{"author": "a"', "null", "[]",
              '{"author": "a", "message": "m", "published_at": "2024-01-01T00:00:00Z", "x": NaN}',
              '{"author": "a", "message": "m", "published_at": "2024-01-01T00:00:00Z", "x": +INF}',
              '{"author": "a", "message": "m", "published_at": "2024-01-01T00:00:00Z"}']
    wire = spark.createDataFrame([(0, i, dt.datetime(2024, 1, 1), v.encode()) for i, v in enumerate(values)],
                                 "partition int, offset bigint, broker_ts timestamp, value binary")
    got = [r.reject_reason for r in D.decode_records(wire).orderBy("offset").collect()]
    assert got == ["blank_author", "blank_message", "blank_published_at", "bad_timestamp",
                   *["malformed"] * 6, None]


def test_first_arrival_is_idempotent_and_keeps_case(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("gg", "a", t, 1, 5), ("gg", "b", t, 0, 9), ("GG", "a", t, 0, 1)],
                               "message string, author string, broker_ts timestamp, partition int, offset bigint")
    once = first_arrival(df, ["message"], ["author"])
    twice = first_arrival(once, ["message"], ["author"])
    assert sorted(rows(once), key=str) == sorted(rows(twice), key=str)
    assert {r["message"]: r["author"] for r in rows(once)} == {"gg": "b", "GG": "a"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4000)), min_size=1, max_size=40))
def test_gap_sessions_match_sequential_runs(spark, events):
    base = dt.datetime(2024, 1, 1)
    data = [(str(k), base + dt.timedelta(seconds=s)) for k, s in events]
    df = spark.createDataFrame(data, "k string, t timestamp")
    got = {(r.k, r.session_no): (r.session_start, r.session_end, r.records)
           for r in gap_sessions(df, ["k"], "t", 600).collect()}
    expected = {}
    for k in {d[0] for d in data}:
        ts = sorted(t for kk, t in data if kk == k)
        runs = [[ts[0]]]
        for t in ts[1:]:
            if (t - runs[-1][-1]).total_seconds() > 600:
                runs.append([t])
            else:
                runs[-1].append(t)
        for i, run in enumerate(runs):
            expected[(k, i + 1)] = (run[0], run[-1], len(run))
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=50, unique_by=lambda t: (t[0], t[1])))
def test_blocked_carry_forward_and_lag_match_sequential_scans(spark, data):
    from chatmood.operators.ordered import last_known, ordered_lag
    df = spark.createDataFrame(data, "k int, o int, v int")
    block = F.floor(F.col("o") / 7)
    got = {(r.k, r.o): r.last for r in
           last_known(df, ["k"], ["o"], block, {"last": F.col("v")}).collect()}
    lag = {(r.k, r.o): (r._prev, r._pos) for r in ordered_lag(df, ["k"], "o", block).collect()}
    for k in {d[0] for d in data}:
        seq = sorted((o, v) for kk, o, v in data if kk == k)
        last, prev = None, None
        for i, (o, v) in enumerate(seq):
            last = v if v is not None else last
            assert got[(k, o)] == last
            assert lag[(k, o)] == (prev, i + 1)
            prev = o
