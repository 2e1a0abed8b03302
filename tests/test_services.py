"""Queries that run several jobs of the service in a row, against plain-Python versions of their rules."""

from __future__ import annotations

import copy
import csv
import glob
import io
import json
import os
import tempfile
from collections import Counter, defaultdict
from urllib.parse import unquote

import model
import numpy as np
from chatmood.plans import dashboard, gold, logs, streams
from chatmood.sources.tables import read_table
from conftest import assert_rows, folder, rows

LABELS = ("positive", "negative", "neutral")


def test_dashboard_pages(spark, world):
    info = {r["video_id"]: r for r in world.video_info()}
    viewers = {r["video_id"]: r["viewers"] for r in world.latest_viewers()}
    counts = defaultdict(Counter)
    for r in world.stored:
        counts[r["video_id"]][r["final_sentiment"]] += 1
    trend = defaultdict(list)
    for r in sorted(world.sentiment_trend(), key=lambda r: r["position"]):
        trend[r["video_id"]].append({"time": r["time"], "score": r["score"]})
    expected = [{"video_id": v, "title": info.get(v, {}).get("title"), "logo_url": info.get(v, {}).get("logo_url"),
                 "viewers": viewers.get(v, 0), "messages": sum(counts[v].values()),
                 **{label: counts[v][label] for label in LABELS}, "trend": trend[v]}
                for v in {*info, *list(counts)} - {None}]
    got = rows(dashboard.serve_dashboard(spark, world.folder))
    assert_rows(got, expected, ("video_id",))
    for r in got:
        for label in LABELS:
            share = r[f"{label}_pct"]
            assert share is None if not r["messages"] else abs(share - 100 * r[label] / r["messages"]) <= 0.05 + 1e-9


def test_exported_files_read_back(spark, world):
    base = logs.export_datasets(spark, world.folder).removeprefix("file:")
    sent = defaultdict(list)
    for r in sorted(world.recover_log_dataset(), key=lambda r: (r["file"], r["line_no"])):
        sent[r["file"]].append({k: r[k] for k in ("video_id", "author", "message", "published_at")})
    for kind in ("csv", "json"):
        seen = {}
        for part in glob.glob(f"{base}/{kind}/file=*/*.txt"):
            name = unquote(os.path.basename(os.path.dirname(part))[len("file="):])
            assert name not in seen
            text = open(part, encoding="utf-8", newline="").read()
            seen[name] = list(csv.DictReader(io.StringIO(text, newline=""))) if kind == "csv" else json.loads(text)
        assert seen == {r["file"]: sent[r["file"]] for r in world.log_lines}
    records = rows(logs.export_log_datasets(spark, world.folder))
    assert Counter(r["file"] for r in records) == Counter(
        {f: len(sent[f]) + 1 for f in {r["file"] for r in world.log_lines}})


def test_replayed_logs(spark, world):
    sent = defaultdict(list)
    for r in world.recover_log_dataset():
        sent[r["video_id"]].append(r)
    expected = []
    for video, found in sent.items():
        valid = [r for r in found if reject_reason(r) is None]
        labels = Counter(world.enrich(m)["final_sentiment"] for m in {r["message"] for r in valid})
        expected.append({"video_id": video, "recovered": len(found), "rejected": len(found) - len(valid),
                         "stored": sum(labels.values()), **{label: labels[label] for label in LABELS}})
    assert_rows(rows(streams.replay_logged_chat(spark, world.folder)), expected, ("video_id",))


def reject_reason(row: dict) -> str | None:
    if any(model.is_blank(row[k]) for k in ("author", "message", "published_at")):
        return "blank"
    return None if model.parse_instant(row["published_at"]) else "bad_timestamp"


def test_capture_to_store(spark, world):
    live = {(r["video_id"], r["live_chat_id"]) for r in world.resolve_live_chats() if r["capturable"]}
    captured = copy.copy(world)
    captured.__dict__["pages"] = [r for r in world.pages if (r["video_id"], r["live_chat_id"]) in live]
    texts = {(r["video_id"], r["message"]) for r in captured.ingest_chat_pages()}
    got = rows(streams.capture_to_store(spark, world.folder))
    assert len(got) == len(texts) and {(r["video_id"], r["message"]) for r in got} == texts
    assert all(r["final_sentiment"] == world.enrich(r["message"])["final_sentiment"] for r in got)


def test_commit_latency(spark, world):
    per_video = defaultdict(set)
    for r in world.stored:
        per_video[r["video_id"]].add(r["message"])
    got = {r["video_id"]: r for r in rows(streams.stream_commit_latency(spark, world.folder))}
    assert {v: r["stored"] for v, r in got.items()} == {v: len(m) for v, m in per_video.items()}
    for r in got.values():
        assert r["first_commit"] <= r["last_commit"] and r["mean_latency_s"] <= r["max_latency_s"] + 1e-3


def test_new_words_solve_the_weight_rules(spark, world):
    texts = [sorted(set(model.valence_tokens(model.clean_valence(m)))) for m in {r["message"] for r in world.valid}]
    texts = [t for t in texts if t]
    known = {w: float(v) for w, (v, _) in world.lex.items() if v is not None}
    new = sorted({w for t in texts for w in t} - set(known))
    place = {w: i for i, w in enumerate(new)}
    holds = np.zeros((len(texts), len(new)))
    for i, t in enumerate(texts):
        holds[i, [place[w] for w in t if w in place]] = 1
    sizes = np.array([len(t) for t in texts])
    settled = np.array([sum(known.get(w, 0.0) for w in t) for t in texts])
    back = holds.T / holds.sum(0)[:, None] / 2
    weights = np.linalg.solve(np.eye(len(new)) - back @ (holds / sizes[:, None]), back @ (settled / sizes))
    expected = [{"word": w, "messages": int(holds[:, i].sum()), "valence": float(weights[i])} for w, i in place.items()]
    assert_rows(rows(gold.expand_lexicon(spark, world.folder)), expected, ("word",), 1e-6)


def test_stream_store_by_video_and_message_total(spark, world):
    got = rows(streams.enrich_chat_stream_by_video(spark, world.folder))
    assert len(got) == len(world.stored)
    assert {(r["video_id"], r["message"], r["final_sentiment"]) for r in got} == {
        (r["video_id"], r["message"], r["final_sentiment"]) for r in world.stored}
    assert rows(dashboard.total_messages(spark, world.folder)) == [{"total": len(world.stored)}]
