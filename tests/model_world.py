"""Brute-force, single-process versions of the queries over one table folder.

Everything here is plain Python over rows read with pyarrow, written
independently of the Spark plans, to check them row by row.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

import pyarrow.parquet as pq

import model as M

LABELS = ("positive", "negative", "neutral")
MINUTE = dt.timedelta(minutes=1)


def naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def round_half_up(x, digits):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def minute(t):
    return t.replace(second=0, microsecond=0)


def secs(a, b):
    return (b - a) / dt.timedelta(microseconds=1) / 1e6


class World:
    def __init__(self, folder):
        self.folder = folder

    # ------------------------------------------------------------ inputs
    @cached_property
    def wire(self):
        return [{**r, "broker_ts": naive(r["broker_ts"])} for r in read(self.folder, "chat_wire")]

    @cached_property
    def decoded(self):
        seen, out = set(), []
        for r in self.wire:
            k = (r["partition"], r["offset"])
            if k in seen:
                continue
            seen.add(k)
            vid, author, message, pub, t, reason = M.decode(bytes(r["value"]))
            out.append({"partition": r["partition"], "offset": r["offset"],
                        "broker_ts": r["broker_ts"], "video_id": vid, "author": author,
                        "message": message, "published_at": pub, "event_time": t,
                        "reject_reason": reason})
        return out

    @cached_property
    def valid(self):
        return [r for r in self.decoded if r["reject_reason"] is None]

    @cached_property
    def lex(self):
        return {r["word"]: (r["valence"], r["polarity"]) for r in read(self.folder, "lexicon")}

    @cached_property
    def stop(self):
        from chatmood.functions.text import default_stop_words
        return set(default_stop_words())

    def enrich(self, m):
        cache = self.__dict__.setdefault("_enrich", {})
        if m not in cache:
            cache[m] = M.enrich_text(m, self.lex, self.stop)
        return cache[m]

    @cached_property
    def stored(self):
        best = {}
        for r in self.valid:
            k = (r["video_id"], r["message"])
            o = (r["broker_ts"], r["partition"], r["offset"])
            if k not in best or o < best[k][0]:
                best[k] = (o, r)
        out = []
        for (_, r) in best.values():
            d = {c: r[c] for c in ("message", "partition", "offset", "video_id", "author",
                                   "published_at", "event_time")}
            d.update(self.enrich(r["message"]))
            out.append(d)
        return out

    # ------------------------------------------------------------ enrichment
    def distinct_messages(self):
        best, copies = {}, Counter()
        for r in self.valid:
            m = r["message"]
            copies[m] += 1
            o = (r["broker_ts"], r["partition"], r["offset"])
            if m not in best or o < best[m][0]:
                best[m] = (o, r)
        return [{"message": m, "partition": r["partition"], "offset": r["offset"],
                 "video_id": r["video_id"], "author": r["author"], "event_time": r["event_time"],
                 "copies": copies[m]} for m, (_, r) in best.items()]

    def reject_summary(self):
        per, tot = Counter(), Counter()
        for r in self.decoded:
            tot[r["video_id"]] += 1
            if r["reject_reason"]:
                per[(r["video_id"], r["reject_reason"])] += 1
        return [{"video_id": v, "reject_reason": k, "records": n, "share": n / tot[v]}
                for (v, k), n in per.items()]

    # ------------------------------------------------------------ dashboard
    def sentiment_by_video(self):
        c = defaultdict(Counter)
        for r in self.stored:
            c[r["video_id"]][r["final_sentiment"]] += 1
        out = []
        for v, cnt in c.items():
            total = sum(cnt[l] for l in LABELS)
            for l in LABELS:
                out.append({"video_id": v, "sentiment": l, "n": cnt[l], "total": total,
                            "pct": round_half_up(100 * cnt[l] / total, 1)})
        return out

    def sentiment_per_minute(self):
        c = defaultdict(Counter)
        for r in self.stored:
            c[(r["video_id"], minute(r["event_time"]))][r["final_sentiment"]] += 1
        out = []
        for (v, m), cnt in c.items():
            rows = sum(cnt.values())
            out.append({"video_id": v, "minute": m, "rows": rows, "positive": cnt["positive"],
                        "negative": cnt["negative"], "neutral": cnt["neutral"],
                        "mean_score": (cnt["positive"] - cnt["negative"]) / rows})
        return out

    def sentiment_history(self):
        c = Counter()
        for r in self.stored:
            h = r["event_time"].replace(minute=0, second=0, microsecond=0)
            c[(h, r["final_sentiment"])] += 1
        return [{"window_start": h, "window_end": h + dt.timedelta(hours=1), "sentiment": s, "n": n}
                for (h, s), n in c.items()]

    def fusion_confusion(self):
        c = Counter((r["valence_sentiment"], r["polarity_sentiment"]) for r in self.stored)
        return [{"valence_sentiment": a, "polarity_sentiment": b, "n": c[(a, b)],
                 "final_sentiment": M.fuse(a, b), "agree": a == b} for a in LABELS for b in LABELS]

    @staticmethod
    def _top(groups, order, k, fields):
        out = []
        for g, items in groups.items():
            for i, it in enumerate(sorted(items, key=order)[:k]):
                out.append({**dict(zip(fields, g)), "rank": i + 1, **it})
        return out

    def content_word_counts(self):
        c = defaultdict(Counter)
        for r in self.stored:
            for t in r["content_tokens"]:
                if t:
                    c[r["video_id"]][t] += 1
        groups = {(v,): [{"token": t, "occurrences": n} for t, n in cnt.items()] for v, cnt in c.items()}
        return self._top(groups, lambda x: (-x["occurrences"], x["token"].encode()), 20, ["video_id"])

    def sentiment_counts(self):
        c = Counter(r["final_sentiment"] for r in self.stored)
        return [{"sentiment": l, "n": c[l]} for l in LABELS]

    def stored_count(self):
        return [{"n": len(self.stored), "videos": len({r["video_id"] for r in self.stored})}]

    def chat_history(self, n=10000):
        g = defaultdict(list)
        for r in self.stored:
            g[(r["video_id"],)].append(r)
        out = self._top({k: [{"author": r["author"], "message": r["message"],
                              "final_sentiment": r["final_sentiment"],
                              "published_at": r["published_at"], "event_time": r["event_time"],
                              "_o": (r["event_time"], r["partition"], r["offset"])} for r in v]
                         for k, v in g.items()}, lambda x: x["_o"], n, ["video_id"])
        for r in out:
            del r["_o"]
        return out

    def latest_messages(self, n=10):
        g = defaultdict(list)
        for r in self.stored:
            g[(r["video_id"],)].append(r)
        cols = ("message", "author", "published_at", "event_time", "valence_sentiment",
                "polarity_sentiment", "sentiment_match", "final_sentiment")

        def neg(r):
            return (-r["event_time"].timestamp(), -r["partition"], -r["offset"])
        out = []
        for (v,), items in g.items():
            for i, r in enumerate(sorted(items, key=neg)[:n]):
                out.append({"video_id": v, "rank": i + 1, **{c: r[c] for c in cols}})
        return out

    def sentiment_trend(self, n=50):
        out = []
        g = defaultdict(list)
        for r in self.stored:
            g[r["video_id"]].append(r)
        for v, items in g.items():
            last = sorted(items, key=lambda r: (r["event_time"], r["partition"], r["offset"]))[-n:]
            for i, r in enumerate(last):
                local = r["event_time"] + dt.timedelta(hours=8)
                out.append({"video_id": v, "position": i + 1, "time": local.strftime("%H:%M"),
                            "score": {"positive": 1, "negative": -1}.get(r["final_sentiment"], 0)})
        return out

    def messages_since(self, cursor=dt.datetime(2026, 3, 5)):
        newer = [r for r in self.stored if r["event_time"] > cursor]
        nxt = max((r["event_time"] for r in newer), default=None)
        return [{"video_id": r["video_id"], "message": r["message"], "partition": r["partition"],
                 "offset": r["offset"], "event_time": r["event_time"],
                 "final_sentiment": r["final_sentiment"], "next_cursor": nxt} for r in newer]

    def negative_spike_alerts(self):
        c = defaultdict(Counter)
        for r in self.stored:
            if r["video_id"] is None:
                continue
            m = minute(r["event_time"])
            for k in range(5):
                c[(r["video_id"], m - k * MINUTE)][r["final_sentiment"] == "negative"] += 1
        out = []
        for (v, s), cnt in c.items():
            rows = cnt[True] + cnt[False]
            if rows >= 20 and cnt[True] / rows >= 0.5:
                out.append({"video_id": v, "window_start": s, "window_end": s + 5 * MINUTE,
                            "rows": rows, "negative": cnt[True], "neg_share": cnt[True] / rows})
        return out

    def lexicon_coverage(self):
        c = defaultdict(Counter)
        for r in self.stored:
            vt = M.valence_tokens(r["valence_text"])
            vm = any(self.lex.get(t, (None, None))[0] is not None for t in vt)
            pm = any(t and self.lex.get(t, (None, None))[1] is not None for t in r["content_tokens"])
            c[r["video_id"]]["rows"] += 1
            c[r["video_id"]]["v"] += vm
            c[r["video_id"]]["p"] += pm
        return [{"video_id": v, "rows": x["rows"], "valence_matched": x["v"], "polarity_matched": x["p"],
                 "valence_share": x["v"] / x["rows"], "polarity_share": x["p"] / x["rows"]}
                for v, x in c.items()]

    def lexicon_gaps(self):
        rows, occ = Counter(), Counter()
        for r in self.stored:
            toks = [t for t in r["content_tokens"] if t and t not in self.lex]
            for t in set(toks):
                rows[t] += 1
            for t in toks:
                occ[t] += 1
        ranked = sorted(rows, key=lambda t: (-rows[t], -occ[t], t.encode()))[:50]
        return [{"rank": i + 1, "token": t, "rows": rows[t], "occurrences": occ[t]}
                for i, t in enumerate(ranked)]

    # ------------------------------------------------------------ activity
    def _with_video(self):
        return [r for r in self.valid if r["video_id"] is not None]

    def top_chatters(self):
        c = defaultdict(Counter)
        for r in self._with_video():
            c[r["video_id"]][r["author"]] += 1
        groups = {(v,): [{"author": a, "messages": n} for a, n in cnt.items()] for v, cnt in c.items()}
        return self._top(groups, lambda x: (-x["messages"], x["author"].encode()), 10, ["video_id"])

    def top_repeated_messages(self):
        c, a = defaultdict(Counter), defaultdict(set)
        for r in self._with_video():
            c[r["video_id"]][r["message"]] += 1
            a[(r["video_id"], r["message"])].add(r["author"])
        groups = {(v,): [{"message": m, "copies": n, "authors": len(a[(v, m)])} for m, n in cnt.items()]
                  for v, cnt in c.items()}
        return self._top(groups, lambda x: (-x["copies"], x["message"].encode()), 10, ["video_id"])

    def author_sentiment_profile(self):
        c, vids = defaultdict(Counter), defaultdict(set)
        for r in self.valid:
            lab = self.enrich(r["message"])["final_sentiment"]
            c[r["author"]][lab] += 1
            c[r["author"]]["messages"] += 1
            if r["video_id"] is not None:
                vids[r["author"]].add(r["video_id"])
        return [{"author": a, "messages": x["messages"], "positive": x["positive"],
                 "negative": x["negative"], "neutral": x["neutral"], "videos": len(vids[a])}
                for a, x in c.items()]

    def late_arrivals(self):
        g = defaultdict(list)
        for r in self.valid:
            g[r["video_id"]].append(secs(r["event_time"], r["broker_ts"]))
        return [{"video_id": v, "records": len(l), "late": sum(x > 60 for x in l),
                 "early": sum(x < 0 for x in l), "max_lag_s": max(l),
                 "late_share": sum(x > 60 for x in l) / len(l)} for v, l in g.items()]

    def duplicate_deliveries(self):
        g = defaultdict(list)
        for r in self.wire:
            g[r["partition"]].append(r["offset"])
        out = []
        for p, offs in g.items():
            d = len(set(offs))
            out.append({"partition": p, "rows": len(offs), "distinct_offsets": d,
                        "repeated_rows": len(offs) - d, "min_offset": min(offs),
                        "max_offset": max(offs), "missing": max(offs) - min(offs) + 1 - d})
        return out

    def emoji_usage(self):
        occ, rec = defaultdict(Counter), defaultdict(Counter)
        for r in self._with_video():
            es = [ch for ch in r["message"] if 0x1F300 <= ord(ch) <= 0x1FAFF]
            for e in es:
                occ[r["video_id"]][e] += 1
            for e in set(es):
                rec[r["video_id"]][e] += 1
        groups = {(v,): [{"emoji": e, "occurrences": n, "records": rec[v][e]} for e, n in cnt.items()]
                  for v, cnt in occ.items()}
        return self._top(groups, lambda x: (-x["occurrences"], ord(x["emoji"])), 10, ["video_id"])

    def peak_minutes(self):
        c = defaultdict(Counter)
        for r in self._with_video():
            c[r["video_id"]][minute(r["event_time"])] += 1
        groups = {(v,): [{"minute": m, "records": n} for m, n in cnt.items()] for v, cnt in c.items()}
        return self._top(groups, lambda x: (-x["records"], x["minute"]), 5, ["video_id"])

    def _runs(self, keyf, gap):
        g = defaultdict(list)
        for r in self._with_video():
            g[keyf(r)].append((r["event_time"], r["partition"], r["offset"]))
        for k, items in g.items():
            items.sort()
            runs, cur = [], [items[0]]
            for x in items[1:]:
                if secs(cur[-1][0], x[0]) > gap:
                    runs.append(cur)
                    cur = [x]
                else:
                    cur.append(x)
            runs.append(cur)
            yield k, runs

    def chat_sessions(self):
        out = []
        for (v, a), runs in self._runs(lambda r: (r["video_id"], r["author"]), 600):
            for i, run in enumerate(runs):
                out.append({"video_id": v, "author": a, "session_no": i + 1,
                            "session_start": run[0][0], "session_end": run[-1][0], "records": len(run)})
        return out

    def spam_bursts(self):
        out = []
        for (v, a, m), runs in self._runs(lambda r: (r["video_id"], r["author"], r["message"]), 60):
            for run in runs:
                if len(run) >= 3:
                    out.append({"video_id": v, "author": a, "message": m, "burst_start": run[0][0],
                                "burst_end": run[-1][0], "records": len(run)})
        return out

    def normalized_message_groups(self):
        ws = "".join(chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680,
                                      *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
        pat = re.compile("[" + re.escape(ws) + "]+")
        variants, recs = defaultdict(set), Counter()
        for r in self.valid:
            nf = pat.sub(" ", unicodedata.normalize("NFKC", r["message"]).lower()).strip(" ")
            variants[nf].add(r["message"])
            recs[nf] += 1
        return [{"normal_form": k, "variants": len(v), "records": recs[k]}
                for k, v in variants.items() if len(v) >= 2]

    def message_length_stats(self):
        g = defaultdict(list)
        for r in self.valid:
            g[r["video_id"]].append(len(r["message"]))
        return [{"video_id": v, "records": len(l), "mean_chars": sum(l) / len(l), "max_chars": max(l),
                 "long_records": sum(x > 200 for x in l)} for v, l in g.items()]

    # ------------------------------------------------------------ gold
    @cached_property
    def gold(self):
        out = []
        for r in read(self.folder, "gold_labels"):
            lab = r["label"]
            if lab is not None:
                lab = lab.strip("".join(M.BLANK)).lower()
            if lab in LABELS:
                out.append({**r, "label": lab})
        return out

    def gold_consensus(self):
        c = defaultdict(Counter)
        for r in self.gold:
            c[r["message"]][r["label"]] += 1
        out = []
        for m, cnt in c.items():
            n = sum(cnt.values())
            top = max(cnt.values())
            winners = [l for l in LABELS if cnt[l] == top]
            out.append({"message": m, "judgements": n, "positive": cnt["positive"],
                        "negative": cnt["negative"], "neutral": cnt["neutral"],
                        "label": winners[0] if len(winners) == 1 else None, "agreement": top / n})
        return out

    def gold_disagreements(self):
        g = defaultdict(list)
        for r in self.gold:
            g[r["message"]].append(r["label"])
        return [{"message": m, "judgements": len(l), "labels": sorted(set(l))}
                for m, l in g.items() if len(l) >= 2 and len(set(l)) >= 2]

    def annotator_agreement(self):
        by_msg = defaultdict(list)
        for r in self.gold:
            by_msg[r["message"]].append(r)
        stats = defaultdict(Counter)
        for m, js in by_msg.items():
            for j in js:
                others = Counter(o["label"] for o in js if o["annotator_id"] != j["annotator_id"])
                s = stats[j["annotator_id"]]
                s["judgements"] += 1
                if others:
                    top = max(others.values())
                    w = [l for l in LABELS if others[l] == top]
                    if len(w) == 1:
                        s["comparable"] += 1
                        s["agreed"] += j["label"] == w[0]
        return [{"annotator_id": a, "judgements": s["judgements"], "comparable": s["comparable"],
                 "agreed": s["agreed"],
                 "agreement_rate": s["agreed"] / s["comparable"] if s["comparable"] else None}
                for a, s in stats.items()]

    def labeled_gold(self):
        return [r for r in self.gold_consensus() if r["label"] is not None and not M.is_blank(r["message"])]

    def model_accuracy(self):
        cons = self.labeled_gold()
        out = []
        for model, col in (("valence", "valence_sentiment"), ("polarity", "polarity_sentiment"),
                           ("final", "final_sentiment")):
            correct = sum(self.enrich(r["message"])[col] == r["label"] for r in cons)
            out.append({"model": model, "n": len(cons), "correct": correct,
                        "accuracy": correct / len(cons) if cons else None})
        return out

    def tune_valence_threshold(self):
        cons = self.labeled_gold()
        out = []
        for k in range(51):
            t = k / 100
            correct = sum(M.label_valence(self.enrich(r["message"])["valence_score"], t) == r["label"]
                          for r in cons)
            out.append({"t": t, "n": len(cons), "correct": correct,
                        "accuracy": correct / len(cons) if cons else None})
        best = max(range(51), key=lambda k: (out[k]["accuracy"] or 0, -k))
        for k, r in enumerate(out):
            r["best"] = k == best
        return out

    # ------------------------------------------------------------ metadata
    @cached_property
    def polls(self):
        return [{**r, "polled_at": naive(r["polled_at"])} for r in read(self.folder, "video_polls")]

    @staticmethod
    def first(items):
        return items[0] if items else None

    @staticmethod
    def viewers(item):
        if not item or not item.get("liveStreamingDetails"):
            return None
        v = item["liveStreamingDetails"].get("concurrentViewers")
        if v is None:
            return None
        v = v.strip("".join(M.BLANK))
        return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None

    def viewer_counts(self):
        return [{"poll_id": r["poll_id"], "video_id": r["video_id"], "polled_at": r["polled_at"],
                 "viewers": self.viewers(self.first(r["items"])) or 0} for r in self.polls]

    def resolve_live_chats(self):
        out = []
        for r in self.polls:
            it = self.first(r["items"])
            cid = None
            if it and it.get("liveStreamingDetails"):
                cid = it["liveStreamingDetails"].get("activeLiveChatId") or None
            out.append({"poll_id": r["poll_id"], "video_id": r["video_id"], "polled_at": r["polled_at"],
                        "live_chat_id": cid, "capturable": cid is not None})
        return out

    def video_details(self):
        out = []
        for r in self.polls:
            it = self.first(r["items"])
            sn = it.get("snippet") if it else None
            title = sn.get("title") if sn else None
            ch = (sn.get("channelId") if sn else None) or None
            out.append({"poll_id": r["poll_id"], "video_id": r["video_id"],
                        "title": title if title is not None else "Title not found",
                        "channel_id": ch, "error": None if ch else "Channel ID not found"})
        return out

    def video_info(self):
        det = {d["poll_id"]: d for d in self.video_details()}
        latest = {}
        for r in self.polls:
            o = (r["polled_at"], r["poll_id"])
            if r["video_id"] not in latest or o > latest[r["video_id"]][0]:
                latest[r["video_id"]] = (o, det[r["poll_id"]])
        chans = {}
        for c in read(self.folder, "channel_pages"):
            t = naive(c["fetched_at"])
            if c["channel_id"] not in chans or t > chans[c["channel_id"]][0]:
                chans[c["channel_id"]] = (t, c)
        out = []
        for v, (_, d) in latest.items():
            logo = None
            if d["channel_id"] in chans:
                it = self.first(chans[d["channel_id"]][1]["items"])
                th = dict(it["snippet"]["thumbnails"] or []) if it and it.get("snippet") else {}
                for size in ("maxres", "high", "medium", "default"):
                    u = (th.get(size) or {}).get("url")
                    if u:
                        logo = u
                        break
            out.append({"video_id": v, "title": d["title"], "channel_id": d["channel_id"],
                        "logo_url": logo, "error": d["error"]})
        return out

    def stream_lifecycle(self):
        g = defaultdict(list)
        for r in self.polls:
            g[r["video_id"]].append(r)
        out = []
        for v, ps in g.items():
            live, ends = [], []
            for p in ps:
                it = self.first(p["items"])
                state = (it.get("snippet") or {}).get("liveBroadcastContent") if it else None
                if state == "live":
                    live.append((p["polled_at"], self.viewers(it) or 0))
                lsd = (it or {}).get("liveStreamingDetails") or {}
                e = lsd.get("actualEndTime")
                if e:
                    try:
                        ends.append(naive(dt.datetime.fromisoformat(e.replace("Z", "+00:00"))))
                    except ValueError:
                        pass
            f = min((x[0] for x in live), default=None)
            l = max((x[0] for x in live), default=None)
            out.append({"video_id": v, "first_live_at": f, "last_live_at": l,
                        "ended_at": min(ends, default=None),
                        "live_s": secs(f, l) if f else None,
                        "peak_viewers": max((x[1] for x in live), default=None), "polls": len(ps)})
        return out

    def engagement_vs_viewers(self):
        chat = Counter()
        for r in self._with_video():
            chat[(r["video_id"], minute(r["event_time"]))] += 1
        pv = defaultdict(list)
        for r in self.viewer_counts():
            pv[r["video_id"]].append(r)
        out = []
        for (v, m), n in chat.items():
            cands = [p for p in pv.get(v, []) if m - 10 * MINUTE <= p["polled_at"] < m + MINUTE]
            best = max(cands, key=lambda p: (p["polled_at"], p["poll_id"]), default=None)
            vw = best["viewers"] if best else None
            out.append({"video_id": v, "minute": m, "messages": n, "viewers": vw,
                        "per_1k_viewers": 1000 * n / vw if vw and vw > 0 else None})
        return out

    # ------------------------------------------------------------ logs
    @cached_property
    def log_lines(self):
        return read(self.folder, "log_lines")

    def recover_log_dataset(self):
        from chatmood.operators.logs import parse_dict_literal
        ann, out = {}, []
        lines = sorted(self.log_lines, key=lambda r: (r["file"], r["line_no"]))
        for r in lines:
            m = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - INFO - Fetching live chat ID for video ID: ([A-Za-z0-9_-]+)",
                             r["line"])
            if m and r["file"] not in ann:
                ann[r["file"]] = m.group(1)
            s = re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - INFO - Sent to Kafka: (.*)", r["line"], re.S)
            if s:
                d = parse_dict_literal(s.group(2))
                out.append({"file": r["file"], "line_no": r["line_no"], "video_id": ann.get(r["file"], ""),
                            **{k: ("" if d is None else d.get(k, "")) for k in ("author", "message", "published_at")}})
        return out

    def log_mean_gap(self):
        st = defaultdict(set)
        for r in self.log_lines:
            f, line = r["file"], r["line"]
            t = None
            if f.endswith("producer.log"):
                try:
                    t = dt.datetime.strptime(line[:19], "%Y-%m-%d %H:%M:%S") if re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", line) else None
                except ValueError:
                    t = None
            elif f.endswith("spark.log"):
                m = re.match(r"INFO:__main__:(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6})", line)
                if m:
                    try:
                        t = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S.%f")
                    except ValueError:
                        t = None
            if t is not None:
                st[f].add(t - dt.timedelta(hours=8))
        out = []
        for f, s in st.items():
            if len(s) >= 2:
                out.append({"file": f, "instants": len(s),
                            "mean_gap_s": round_half_up(secs(min(s), max(s)) / (len(s) - 1), 2)})
        return out

    # ------------------------------------------------------------ pages
    @cached_property
    def pages(self):
        return [{**r, "polled_at": naive(r["polled_at"])} for r in read(self.folder, "chat_pages")]

    def page_event_mix(self):
        g = defaultdict(lambda: Counter())
        ids = defaultdict(set)
        for p in self.pages:
            c = g[p["video_id"]]
            items = p["items"] or []
            c["pages"] += 1
            c["empty_pages"] += not items
            c["items"] += len(items)
            for it in items:
                sn = it.get("snippet")
                c["text_items"] += bool(sn and sn.get("textMessageDetails") is not None)
                c["other_events"] += bool(sn and sn.get("type") is not None and sn.get("type") != "textMessageEvent")
                if it.get("id") is not None:
                    ids[p["video_id"]].add(it["id"])
        return [{"video_id": v, **{k: c[k] for k in ("pages", "empty_pages", "items", "text_items", "other_events")},
                 "repeated_items": c["items"] - len(ids[v])} for v, c in g.items()]

    def ingest_chat_pages(self):
        def reason(it):
            sn = it["snippet"]
            a = (it.get("authorDetails") or {}).get("displayName")
            m = sn["textMessageDetails"].get("messageText")
            p = sn.get("publishedAt")
            if M.is_blank(a):
                return "blank_author"
            if M.is_blank(m):
                return "blank_message"
            if M.is_blank(p):
                return "blank_published_at"
            if M.parse_instant(p) is None:
                return "bad_timestamp"
            return None

        def cands(p):
            for i, it in enumerate(p["items"] or []):
                sn = it.get("snippet")
                if sn and sn.get("textMessageDetails") is not None:
                    yield i + 1, it, reason(it)

        g = defaultdict(list)
        for p in self.pages:
            g[p["video_id"]].append(p)
        out = []
        for v, ps in g.items():
            ps.sort(key=lambda p: p["page_no"])
            t0, valid = ps[0]["polled_at"], 0
            for p in ps:
                if not (valid < 5000 and secs(t0, p["polled_at"]) < 3600):
                    break
                for no, it, why in cands(p):
                    if why is None:
                        valid += 1
                        t = M.parse_instant(it["snippet"]["publishedAt"]) + dt.timedelta(hours=8)
                        pub = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "+08:00"
                        out.append({"poll_id": p["poll_id"], "item_no": no, "video_id": v,
                                    "item_id": it.get("id"), "author": it["authorDetails"]["displayName"],
                                    "message": it["snippet"]["textMessageDetails"]["messageText"],
                                    "published_at": pub})
        return out



class MoreWorld(World):
    """Brute-force versions of the remaining queries."""

    def decode_chat_wire(self):
        return self.decoded

    def clean_chat_text(self):
        return [{"message": m, **{k: self.enrich(m)[k] for k in (
            "valence_text", "polarity_text", "tokens", "content_tokens", "content_text")}}
            for m in {r["message"] for r in self.valid}]

    def valence_scores(self):
        return [{"message": m, "valence_score": self.enrich(m)["valence_score"],
                 "valence_sentiment": self.enrich(m)["valence_sentiment"]}
                for m in {r["message"] for r in self.valid}]

    def polarity_scores(self):
        return [{"message": m, "polarity_score": self.enrich(m)["polarity_score"],
                 "polarity_sentiment": self.enrich(m)["polarity_sentiment"]}
                for m in {r["message"] for r in self.valid}]

    def enrich_chat_by_video(self):
        return self.stored

    def sentiment_share(self):
        c = self.sentiment_counts()
        total = sum(r["n"] for r in c)
        if total == 0:
            return []
        return [{**r, "total": total, "pct": round_half_up(100 * r["n"] / total, 1)} for r in c]

    def merge_feed(self):
        hist = defaultdict(list)
        for r in self.chat_history():
            hist[r["video_id"]].append(r)
        out = []
        for r in self.chat_history():
            out.append({"video_id": r["video_id"], "origin": "feed", "author": r["author"] or "Unknown",
                        "message": r["message"] or "", "final_sentiment": r["final_sentiment"] or "neutral",
                        "published_at": r["published_at"] or ""})
        for r in self.latest_messages():
            shown = {(h["message"], h["published_at"]) for h in hist[r["video_id"]]}
            if (r["message"], r["published_at"]) not in shown:
                out.append({"video_id": r["video_id"], "origin": "incoming", "author": r["author"],
                            "message": r["message"], "final_sentiment": r["final_sentiment"],
                            "published_at": r["published_at"]})
        return out

    def channel_sentiment(self):
        latest = {}
        for d, p in zip(self.video_details(), self.polls):
            if d["channel_id"] is None:
                continue
            o = (p["polled_at"], p["poll_id"])
            if d["video_id"] not in latest or o > latest[d["video_id"]][0]:
                latest[d["video_id"]] = (o, d["channel_id"])
        c, vids = defaultdict(Counter), defaultdict(set)
        for r in self.stored:
            ch = latest[r["video_id"]][1] if r["video_id"] in latest else None
            c[ch]["messages"] += 1
            c[ch][r["final_sentiment"]] += 1
            if r["video_id"] is not None:
                vids[ch].add(r["video_id"])
        return [{"channel_id": ch, "videos": len(vids[ch]), "messages": x["messages"],
                 "positive": x["positive"], "negative": x["negative"], "neutral": x["neutral"],
                 "negative_share": x["negative"] / x["messages"]} for ch, x in c.items()]

    def viewer_timeline(self):
        g = defaultdict(list)
        for p in self.polls:
            it = self.first(p["items"])
            state = (it.get("snippet") or {}).get("liveBroadcastContent") if it else None
            v = self.viewers(it)
            if state == "live" and v is not None:
                g[(p["video_id"], minute(p["polled_at"]))].append(v)
        return [{"video_id": k[0], "minute": k[1], "polls": len(v), "max_viewers": max(v),
                 "min_viewers": min(v)} for k, v in g.items()]

    def latest_viewers(self):
        best = {}
        for r in self.viewer_counts():
            o = (r["polled_at"], r["poll_id"])
            if r["video_id"] not in best or o > best[r["video_id"]][0]:
                best[r["video_id"]] = (o, r)
        return [{"video_id": v, "polled_at": r["polled_at"], "viewers": r["viewers"],
                 "poll_id": r["poll_id"]} for v, (_, r) in best.items()]

    def video_dimension_upsert(self):
        def parse(s):
            try:
                return naive(dt.datetime.fromisoformat(s.replace("Z", "+00:00")))
            except (ValueError, AttributeError):
                return None
        best = defaultdict(dict)
        last = {}
        for p in self.polls:
            it = self.first(p["items"]) or {}
            sn, lsd = it.get("snippet") or {}, it.get("liveStreamingDetails") or {}
            vals = {"title": sn.get("title"), "channel_id": sn.get("channelId"),
                    "live_chat_id": lsd.get("activeLiveChatId"),
                    "started_at": lsd.get("actualStartTime"), "ended_at": lsd.get("actualEndTime"),
                    "broadcast_state": sn.get("liveBroadcastContent")}
            o = (p["polled_at"], p["poll_id"])
            v = p["video_id"]
            last[v] = max(last.get(v, p["polled_at"]), p["polled_at"])
            for k, x in vals.items():
                if x is None or x == "":
                    continue
                if k in ("started_at", "ended_at"):
                    x = parse(x)
                    if x is None:
                        continue
                if k not in best[v] or o > best[v][k][0]:
                    best[v][k] = (o, x)
        keys = ("title", "channel_id", "live_chat_id", "started_at", "ended_at", "broadcast_state")
        return [{"video_id": v, **{k: best[v][k][1] if k in best[v] else None for k in keys},
                 "last_polled_at": last[v]} for v in last]

    def messages_per_log(self):
        c = Counter(r["file"] for r in self.recover_log_dataset())
        return [{"file": f, "messages": c[f]} for f in {r["file"] for r in self.log_lines}]

    def _stamps(self):
        st = defaultdict(set)
        for r in self.log_lines:
            f, line = r["file"], r["line"]
            t = None
            if f.endswith("producer.log") and re.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", line):
                try:
                    t = dt.datetime.strptime(line[:19], "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    t = None
            elif f.endswith("spark.log"):
                m = re.match(r"INFO:__main__:(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6})", line)
                if m:
                    try:
                        t = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S.%f")
                    except ValueError:
                        t = None
            if t is not None:
                st[f].add(t - dt.timedelta(hours=8))
        return st

    def log_cadence_gaps(self):
        out = []
        for f, s in self._stamps().items():
            s = sorted(s)
            for i in range(1, len(s)):
                out.append({"file": f, "gap_no": i, "from_ts": s[i - 1], "to_ts": s[i],
                            "gap_s": secs(s[i - 1], s[i])})
        return out

    def run_summary(self):
        runs = {r["file"].rsplit("/", 1)[0] if "/" in r["file"] else "" for r in self.log_lines}
        sends = defaultdict(list)
        stamp_of = {(r["file"], r["line_no"]): r["line"][:19] for r in self.log_lines}
        for r in self.recover_log_dataset():
            if r["file"].endswith("producer.log"):
                t = dt.datetime.strptime(stamp_of[(r["file"], r["line_no"])], "%Y-%m-%d %H:%M:%S")
                sends[r["file"].rsplit("/", 1)[0]].append(t - dt.timedelta(hours=8))
        batches = defaultdict(set)
        for f, s in self._stamps().items():
            if f.endswith("spark.log"):
                batches[f.rsplit("/", 1)[0]] |= s
        out = []
        for run in runs:
            s, b = sends.get(run, []), sorted(batches.get(run, set()))
            span = secs(b[0], b[-1]) if b else None
            out.append({"run": run, "messages": len(s), "first_send": min(s, default=None),
                        "last_send": max(s, default=None),
                        "message_span_s": secs(min(s), max(s)) if s else None,
                        "batches": len(b), "batch_span_s": span,
                        "mean_batch_gap_s": round_half_up(span / (len(b) - 1), 2) if len(b) >= 2 else None})
        return out

    def throughput(self):
        out = []
        for r in self.run_summary():
            def rate(n, span):
                return 60 * n / span if span else None
            out.append({"run": r["run"], "messages_per_min": rate(r["messages"], r["message_span_s"]),
                        "batches_per_min": rate(r["batches"], r["batch_span_s"])})
        return out

    def batch_log_labels(self):
        out = []
        byfile = defaultdict(list)
        for r in self.log_lines:
            if r["file"].endswith("spark.log"):
                byfile[r["file"]].append(r)
        for f, lines in byfile.items():
            lines.sort(key=lambda r: r["line_no"])
            active, ts, header_seen, k = False, None, False, 0
            for r in lines:
                line = r["line"]
                m = re.match(r"INFO:__main__:(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6})", line)
                if m:
                    try:
                        ts = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S.%f") - dt.timedelta(hours=8)
                    except ValueError:
                        ts = None
                    active, header_seen, k = True, False, 0
                    continue
                if line.strip() == "":
                    active = False
                    continue
                if not active or not line.startswith("|"):
                    continue
                if not header_seen:
                    header_seen = True
                    continue
                k += 1
                if line.count("|") >= 6:
                    parts = line.rsplit("|", 5)
                    msg = parts[0][1:].rstrip(" ")
                    v, p, mt, fl = (x.strip() for x in parts[1:5])
                else:
                    msg = v = p = mt = fl = None
                out.append({"file": f, "line_no": r["line_no"], "batch_ts": ts, "row_no": k,
                            "message": msg, "legacy_valence": v, "legacy_polarity": p,
                            "legacy_match": mt, "legacy_final": fl})
        return out

    def producer_issue_summary(self):
        kinds = [("send", "INFO", "Sent to Kafka: "),
                 ("announce", "INFO", "Fetching live chat ID for video ID: "),
                 ("skipped_event", "WARNING", "Message skipped due to missing"),
                 ("missing_key", "ERROR", "Missing or empty key"),
                 ("invalid_skipped", "WARNING", "Invalid data skipped:"),
                 ("rate_limited", "ERROR", "Rate limit exceeded")]
        g = defaultdict(list)
        for r in self.log_lines:
            if not r["file"].endswith("producer.log"):
                continue
            m = re.fullmatch(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - ([A-Z]+) - (.*)", r["line"], re.S)
            if not m:
                g[(r["file"], "unstamped")].append(None)
                continue
            kind = "other"
            for name, lvl, pre in kinds:
                if m.group(2) == lvl and m.group(3).startswith(pre):
                    kind = name
                    break
            try:
                t = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S") - dt.timedelta(hours=8)
            except ValueError:
                t = None
            g[(r["file"], kind)].append(t)
        return [{"file": f, "kind": k, "lines": len(ts),
                 "first_ts": min((t for t in ts if t), default=None),
                 "last_ts": max((t for t in ts if t), default=None)} for (f, k), ts in g.items()]

    def delivery_reconciliation(self):
        sent = defaultdict(list)
        for r in self.recover_log_dataset():
            if r["video_id"]:
                sent[r["video_id"]].append((r["message"], r["published_at"]))
        landed = defaultdict(list)
        for r in self.valid:
            if r["video_id"]:
                landed[r["video_id"]].append((r["message"], r["published_at"]))
        return [{"video_id": v, "sent": len(sent.get(v, [])), "landed": len(landed.get(v, [])),
                 "matched_pairs": len(set(sent.get(v, [])) & set(landed.get(v, [])))}
                for v in set(sent) | set(landed)]

    def legacy_label_agreement(self):
        c = Counter()
        for r in self.batch_log_labels():
            if M.is_blank(r["message"]):
                continue
            c[(r["legacy_final"], self.enrich(r["message"])["final_sentiment"])] += 1
        return [{"legacy_final": a, "final_sentiment": b, "n": n} for (a, b), n in c.items()]

    def end_to_end_latency(self):
        sends = defaultdict(list)
        for r in self.recover_log_dataset():
            t = M.parse_instant(r["published_at"])
            if t is not None:
                sends[(r["file"].rsplit("/", 1)[0], r["message"].rstrip(" "))].append(t)
        g = defaultdict(list)
        for r in self.batch_log_labels():
            run = r["file"].rsplit("/", 1)[0]
            cands = [t for t in sends.get((run, r["message"]), []) if r["batch_ts"] and t <= r["batch_ts"]]
            g[run].append(secs(max(cands), r["batch_ts"]) if cands else None)
        return [{"run": run, "rows": len(l), "matched": sum(x is not None for x in l),
                 "mean_latency_s": (sum(x for x in l if x is not None) / sum(x is not None for x in l))
                 if any(x is not None for x in l) else None,
                 "max_latency_s": max((x for x in l if x is not None), default=None)}
                for run, l in g.items()]

    def stream_chat_rate(self):
        c = Counter((r["video_id"], minute(r["event_time"])) for r in self._with_video())
        return [{"video_id": v, "minute": m, "records": n} for (v, m), n in c.items()]

    def stream_reject_monitor(self):
        c = Counter(r["reject_reason"] for r in self.decoded if r["reject_reason"])
        return [{"reject_reason": k, "records": n} for k, n in c.items()]

    def stream_sentiment_counts(self):
        c = Counter(self.enrich(m)["final_sentiment"] for m in {r["message"] for r in self.valid})
        return [{"sentiment": l, "n": c[l]} for l in LABELS]
