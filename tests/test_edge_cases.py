"""Edge cases of the report, log, ingest and metadata operators on rows the
tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatmood.operators import ingest as IG
from chatmood.operators import logs as LG
from chatmood.operators import metadata as MD
from chatmood.operators import reports as R
from chatmood.sources.tables import CHANNEL_PAGES_SCHEMA, CHAT_PAGES_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def test_cadence_gaps_collapse_equal_stamps(spark):
    stamps = spark.createDataFrame(
        [("r/producer.log", T0 + dt.timedelta(seconds=s)) for s in (0, 0, 5, 11)], "file string, ts timestamp")
    distinct = stamps.distinct()
    gaps = [(r.gap_no, r.gap_s) for r in LG.cadence_gaps(distinct).orderBy("gap_no").collect()]
    assert gaps == [(1, 5.0), (2, 6.0)]
    assert LG.mean_gap(distinct).first().mean_gap_s == 5.5


def test_first_announcement_tags_later_sends(spark):
    # made-up producer log lines for the test
    lines = [
        "2024-01-01 08:00:00 - INFO - Sent to Kafka: {'author': 'a', 'message': 'm1', 'published_at': 't'}",
        "2024-01-01 08:00:01 - INFO - Fetching live chat ID for video ID: vid-B_2",
        "2024-01-01 08:00:02 - INFO - Sent to Kafka: {'author': 'b', 'message': \"it's\", 'published_at': 't'}",
        "2024-01-01 08:00:03 - INFO - Fetching live chat ID for video ID: other",
        "2024-01-01 08:00:04 - INFO - Sent to Kafka: {broken}",
        "2024-01-01 08:00:05 - INFO - Sent to Kafka: {'author': 'c\\xe9\\U0001f602', 'message': 'x\\\\y'}",
    ]
    df = spark.createDataFrame([("run/producer.log", i + 1, l) for i, l in enumerate(lines)],
                               "file string, line_no bigint, line string")
    got = [(r.line_no, r.video_id, r.author, r.message, r.published_at)
           for r in LG.recover_dataset(df).orderBy("line_no").collect()]
    assert got == [(1, "", "a", "m1", "t"), (3, "vid-B_2", "b", "it's", "t"),
                   (5, "vid-B_2", "", "", ""), (6, "vid-B_2", "cé😂", "x\\y", "")]


def test_dict_literal_reader_rejects_non_string_values():
    assert LG.parse_dict_literal("{'a': 'b', \"c\": 'd',}") == {"a": "b", "c": "d"}
    assert LG.parse_dict_literal("{'a': None}") is None
    assert LG.parse_dict_literal("{'a': 'b'") is None
    assert LG.parse_dict_literal("{'a': 'b'} tail") is None
    assert LG.parse_dict_literal("{}") == {}


def _item(i, text="hi"):
    return {"id": f"i{i}", "snippet": {"type": "textMessageEvent", "publishedAt": "2024-01-01T00:00:00Z",
                                       "textMessageDetails": {"messageText": text}},
            "authorDetails": {"channelId": "c", "displayName": "u", "isChatModerator": False}}


def test_capture_takes_whole_pages_and_may_overshoot(spark):
    pages = [(p, "v", "chat", p, T0 + dt.timedelta(seconds=5 * p), None, 5000,
              [_item(3 * p + k) for k in range(3)]) for p in (1, 2, 3)]
    df = spark.createDataFrame(pages, CHAT_PAGES_SCHEMA)
    taken = IG.taken_pages(df, max_messages=5)
    assert sorted(r.page_no for r in taken.collect()) == [1, 2]
    assert IG.page_candidates(taken).count() == 6


def test_capture_stops_at_the_time_limit(spark):
    pages = [(p, "v", "chat", p, T0 + dt.timedelta(seconds=s), None, 5000, [_item(p)])
             for p, s in ((1, 0), (2, 3599), (3, 3600), (4, 10))]
    taken = IG.taken_pages(spark.createDataFrame(pages, CHAT_PAGES_SCHEMA))
    assert sorted(r.page_no for r in taken.collect()) == [1, 2]


def test_logo_falls_back_past_missing_and_empty_sizes(spark):
    thumbs = {"high": {"url": "", "width": 1, "height": 1}, "medium": {"url": "m", "width": 1, "height": 1},
              "default": {"url": "d", "width": 1, "height": 1}}
    rows = [("c1", T0, [{"id": "c1", "snippet": {"title": "t", "thumbnails": thumbs}}]),
            ("c2", T0, []),
            ("c3", T0, [{"id": "c3", "snippet": {"title": "t", "thumbnails": {"standard": {"url": "s", "width": 1, "height": 1}}}}])]
    got = {r.channel_id: r.logo_url for r in MD.channel_logos(spark.createDataFrame(rows, CHANNEL_PAGES_SCHEMA)).collect()}
    assert got == {"c1": "m", "c2": None, "c3": None}


def test_merge_keeps_repeats_inside_a_push(spark):
    schema = "video_id string, author string, message string, final_sentiment string, published_at string"
    feed = spark.createDataFrame([("v", "u", "a", "neutral", "t1")], schema)
    incoming = spark.createDataFrame([("v", "u", "a", "neutral", "t1"), ("v", "u", "b", "neutral", "t2"),
                                      ("v", "u", "b", "neutral", "t2")], schema)
    got = sorted((r.origin, r.message) for r in R.merge_feed(feed, incoming).collect())
    assert got == [("feed", "a"), ("incoming", "b"), ("incoming", "b")]


def test_counts_of_nothing(spark):
    empty = spark.createDataFrame([], "final_sentiment string")
    counts = R.sentiment_counts(empty)
    assert sorted((r.sentiment, r.n) for r in counts.collect()) == [
        ("negative", 0), ("neutral", 0), ("positive", 0)]
    assert R.sentiment_share(counts).count() == 0


def test_viewer_numbers(spark):
    def poll(v):
        return [{"id": "x", "snippet": None, "liveStreamingDetails": {
            "actualStartTime": None, "actualEndTime": None, "activeLiveChatId": None, "concurrentViewers": v}}]
    vals = [" 1200", "-1", "1.2K", "n/a", "", None, "+7"]
    df = spark.createDataFrame([(i, "v", T0, poll(v)) for i, v in enumerate(vals)] + [(99, "v", T0, [])],
                               "poll_id bigint, video_id string, polled_at timestamp, items array<struct<id: string, "
                               "snippet: struct<title: string, channelId: string, liveBroadcastContent: string>, "
                               "liveStreamingDetails: struct<actualStartTime: string, actualEndTime: string, "
                               "activeLiveChatId: string, concurrentViewers: string>>>")
    got = {r.poll_id: r.viewers for r in MD.viewer_counts(df).collect()}
    assert got == {0: 1200, 1: -1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 7, 99: 0}


def test_messages_since_has_no_cap(spark):
    from chatmood.operators.reports import top_k
    df = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=i)) for i in range(40)], "i int, t timestamp")
    newer = df.filter(F.col("t") > F.lit(T0 + dt.timedelta(seconds=14)))
    assert newer.count() == 25
    assert top_k(df, [], [F.col("t").desc()], 10).count() == 10
