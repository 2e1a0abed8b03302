"""Bursts, mood, phrases, audiences and titles against plain single-process versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from chatmood.operators import segments as S
from chatmood.operators import versions as V
from chatmood.plans import enrichment, streams
from chatmood.sources.tables import read_table
from conftest import assert_rows, folder, rows
from model_world import naive, read

LABELS = ("positive", "negative", "neutral")


def label_counts(world, messages) -> dict:
    found = Counter(world.enrich(m)["final_sentiment"] for m in messages)
    return {label: found[label] for label in LABELS}


def video_channels(world) -> dict:
    latest = {}
    for d, p in zip(world.video_details(), world.polls):
        if d["channel_id"] is not None:
            latest[d["video_id"]] = max(latest.get(d["video_id"], ()), (p["polled_at"], p["poll_id"], d["channel_id"]))
    return {v: x[2] for v, x in latest.items()}


def test_phrases(spark, world):
    pairs = Counter()
    for r in world.clean_chat_text():
        words = [t for t in r["tokens"] if t]
        pairs.update(zip(words, words[1:]))
    first, second, n = Counter(), Counter(), sum(pairs.values())
    for (a, b), k in pairs.items():
        first[a] += k
        second[b] += k
    expected = []
    for (a, b), k in pairs.items():
        table = np.array([[k, first[a] - k], [second[b] - k, n - first[a] - second[b] + k]], float)
        chance = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / n
        held = table > 0
        ratio = 2 * float((table[held] * np.log(table[held] / chance[held])).sum())
        expected.append({"first": a, "second": b, "pairs": k, "first_pairs": first[a], "second_pairs": second[b],
                         "strength": -ratio if k < chance[0, 0] else ratio})
    assert_rows(rows(enrichment.chat_phrases(spark, world.folder)), expected, ("first", "second"), 1e-6)


def best_bursts(times: list[dt.datetime]) -> list[tuple]:
    """Runs of busy gaps on the cheapest path, by one pass over all gaps with the full costs."""
    gaps = [(b - a) / dt.timedelta(microseconds=1) for a, b in zip(times, times[1:])]
    mean = sum(gaps) / len(gaps) if gaps else 0
    if not mean:
        return []
    paths = {0: (0.0, 0, ()), 1: (math.inf, 0, ())}
    for k, x in enumerate(gaps):
        found = {}
        for state in (0, 1):
            ways = []
            for before, (cost, busy, at) in paths.items():
                cost += (2 * x / mean - math.log(2) + (math.log(len(gaps)) if before == 0 else 0)) if state else x / mean
                ways.append((round(cost, 7), busy + state, cost, (k, at) if state else at))
            least = min(ways, key=lambda w: w[:2])
            found[state] = (least[2], least[1], least[3])
        paths = found
    _, _, at = min(paths.values(), key=lambda p: (round(p[0], 7), p[1]))
    busy = []
    while at:
        busy.append(at[0])
        at = at[1]
    runs = [[k for _, k in run] for _, run in groupby(enumerate(busy[::-1]), lambda p: p[1] - p[0])]
    return [(times[run[0]], times[run[-1] + 1]) for run in runs]


def chat_times(world) -> dict:
    found = defaultdict(list)
    for r in world.valid:
        if r["video_id"] is not None:
            found[r["video_id"]].append((r["event_time"], r["message"]))
    return {v: sorted(x) for v, x in found.items()}


def test_bursts_do_not_depend_on_blocks(spark):
    # Made-up times: quiet chat with three floods, one of them with many records at one instant.
    chance, at, times = np.random.default_rng(4), 0.0, []
    for k in range(900):
        fast = 200 <= k < 260 or 500 <= k < 640 or 700 <= k < 720
        at += 0.0 if 700 <= k < 720 else float(chance.exponential(2 if fast else 60))
        times.append(dt.datetime(2026, 3, 2) + dt.timedelta(seconds=round(at, 3)))
    chat = spark.createDataFrame([("v", t) for t in times] + [("one", times[0])] + [("same", times[0])] * 3,
                                 "video_id string, event_time timestamp").repartition(3)
    expected = best_bursts(times)
    assert len(expected) >= 3
    for size in (5, 64, 1 << 16):
        assert sorted(tuple(r)[1:] for r in S.chat_bursts(chat, size).collect()) == expected


def least_cost_stretches(minutes: list[dict]) -> list[int]:
    """First minutes of the best cutting, comparing all cuttings that end at each minute."""
    n = len(minutes)
    weight, signed = [m["rows"] for m in minutes], [m["positive"] - m["negative"] for m in minutes]
    score, cut = [s / w for s, w in zip(signed, weight)], math.log(sum(weight))
    best = [(0.0, 0, ())]
    for end in range(1, n + 1):
        ways, w, s, q = [], 0, 0, 0.0
        for start in reversed(range(end)):
            w, s, q = w + weight[start], s + signed[start], q + weight[start] * score[start] ** 2
            cost, cuts, path = best[start]
            ways.append((round(cost + q - s * s / w + (cut if start else 0), 7), cuts + (start > 0),
                         (*path, start) if start else path, cost + q - s * s / w + (cut if start else 0)))
        least = min(ways)
        best.append((least[3], least[1], least[2]))
    return [0, *best[n][2]]


@pytest.mark.parametrize("seed", range(6))
def test_planted_mood_shifts_and_ties(seed):
    # Made-up minutes: the mood turns at known places; small whole numbers give many ties.
    chance = np.random.default_rng(seed)
    moods = np.repeat([0.9, -0.9, 0.1, 0.9], 40)
    sizes = chance.integers(1, 12, len(moods))
    minutes = []
    for mood, n in zip(moods, sizes):
        up = int(chance.binomial(n, (1 + mood) / 2))
        minutes.append({"rows": int(n), "positive": up, "negative": int(n) - up})
    signed = np.array([m["positive"] - m["negative"] for m in minutes], float)
    found = S.even_stretches(sizes.astype(float), signed)
    assert found == least_cost_stretches(minutes)
    assert all(min(abs(f - at) for f in found) <= 3 for at in (40, 80, 120))
    even = [{"rows": 1, "positive": int(x), "negative": 1 - int(x)} for x in chance.integers(0, 2, 60)]
    assert S.even_stretches(np.ones(60), np.array([m["positive"] - m["negative"] for m in even], float)) == least_cost_stretches(even)


def title_versions(polls: list[dict]) -> dict:
    latest, found = {}, defaultdict(list)
    for p in polls:
        snippet = ((p["items"] or [None])[0] or {}).get("snippet") or {}
        if snippet.get("title") and snippet.get("channelId"):
            key = (p["video_id"], naive(p["polled_at"]))
            latest[key] = max(latest.get(key, ()), (p["poll_id"], snippet["title"], snippet["channelId"]))
    for (video, at), (_, *name) in sorted(latest.items()):
        if not found[video] or found[video][-1][1] != name:
            found[video].append((at, name))
    return found


def test_late_polls_correct_versions(spark, tmp_path):
    polls, path = read_table(spark, folder("sf0.01"), "title_polls"), str(tmp_path / "dimension")
    for load, part in enumerate((1, 0, 1)):
        V.land_polls(polls.where(f"poll_id % 2 = {part}"), path, load)
    kept = V.current_versions(spark.read.schema(V.VERSION_SCHEMA).parquet(path + "/versions"))
    whole = V.video_versions(V.named_polls(polls))
    assert sorted(map(str, kept.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_silent_captures(spark, world):
    heard = defaultdict(list)
    for r in world.valid:
        heard[r["video_id"]].append(r["broker_ts"])
    heard.pop(None, None)
    expected = []
    for poll, count in zip(world.polls, world.viewer_counts()):
        state = ((world.first(poll["items"]) or {}).get("snippet") or {}).get("liveBroadcastContent")
        at = poll["polled_at"]
        if state == "live" and count["viewers"] > 0 and not any(
                at - dt.timedelta(seconds=60) <= t <= at for t in heard[poll["video_id"]]):
            expected.append({"poll_id": poll["poll_id"], "video_id": poll["video_id"], "polled_at": at, "viewers": count["viewers"]})
    assert expected
    assert_rows(rows(streams.stream_silent_captures(spark, world.folder)), expected, ("poll_id",))


def test_steps_of_a_block_come_from_plain_numbers():
    """Blocks reach Python as arrays of numbers, not as one object per instant."""
    costs, gaps = S.gap_costs(np.array([-1, 2, 4]), np.array([2, 1, 3]), 2.0)
    assert gaps == [1, 1, 1, 2]
    assert costs == pytest.approx([-S.BURST_GAIN, 1 - S.BURST_GAIN, 2 - S.BURST_GAIN, -2 * S.BURST_GAIN])
