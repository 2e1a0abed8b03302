"""A slow, plain-Python model of the chat rules, used only to check the
Spark jobs row by row on small inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

W = "\t\n\x0b\x0c\r "
BLANK = set(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                              *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
URL_MENTION = re.compile(r"(?:https?://|www\.)[^\t\n\x0b\x0c\r ]*|@[A-Za-z0-9_]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})")

NEGATORS = {"not", "no", "never", "dont", "cant", "isnt"}
BOOSTERS = {"very": Decimal("0.293"), "really": Decimal("0.293"), "slightly": Decimal("-0.293")}
SCALES = [Decimal("1"), Decimal("0.95"), Decimal("0.9")]
INTENSIFIERS = {"very": Decimal("1.3"), "really": Decimal("1.3"), "slightly": Decimal("0.5")}


def is_blank(s):
    return s is None or all(c in BLANK for c in s)


def parse_instant(s):
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(value: bytes):
    """(video_id, author, message, published_at, event_time, reason)."""
    try:
        o = json.loads(value.decode("utf-8"))
    except Exception:
        o = None
    if not isinstance(o, dict):
        return (None, None, None, None, None, "malformed")
    g = [o.get(k) for k in ("video_id", "author", "message", "published_at")]
    vid, author, message, pub = g
    t = parse_instant(pub)
    if is_blank(author):
        reason = "blank_author"
    elif is_blank(message):
        reason = "blank_message"
    elif is_blank(pub):
        reason = "blank_published_at"
    elif t is None:
        reason = "bad_timestamp"
    else:
        reason = None
    return (vid, author, message, pub, t if reason is None else None, reason)


def _keep_valence(c):
    o = ord(c)
    return (c.isascii() and c.isalpha()) or c in W or 0x7F <= o <= 0x1F9F or 0xE000 <= o <= 0x10FC00


def clean_valence(m):
    return "".join(c for c in URL_MENTION.sub("", m) if _keep_valence(c)).lower()


def clean_polarity(m):
    return "".join(c for c in URL_MENTION.sub("", m)
                   if (c.isascii() and (c.isalpha() or c == "_")) or c in W).lower()


def tokenize(t):
    return re.split("[\t\n\x0b\x0c\r ]+", t)


def content(tokens, stop):
    return [t for t in tokens if t not in stop]


def valence_tokens(vt):
    spaced = "".join(f" {c} " if 0x1F300 <= ord(c) <= 0x1FAFF else c for c in vt)
    return [t for t in re.split("[\t\n\x0b\x0c\r ]+", spaced) if t]


def valence_score(vt, lex):
    toks = valence_tokens(vt)
    but = toks.index("but") if "but" in toks else None
    s = Decimal(0)
    for i, t in enumerate(toks):
        v = lex.get(t, (None, None))[0]
        if v is None:
            continue
        v = word = Decimal(v)
        prev = [toks[i - d] for d in (1, 2, 3) if i - d >= 0]
        for d, p in enumerate(prev):
            if p in BOOSTERS:
                b = BOOSTERS[p] * SCALES[d]
                v += b if word >= 0 else -b
        if any(p in NEGATORS for p in prev):
            v *= Decimal("-0.74")
        if but is not None:
            if i < but:
                v *= Decimal("0.5")
            elif i > but:
                v *= Decimal("1.5")
        s += v
    f = float(s)
    score = f / math.sqrt(f * f + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def polarity(content_tokens, lex):
    words = [t for t in content_tokens if t]
    vals = []
    for i, w in enumerate(words):
        p = lex.get(w, (None, None))[1]
        if p is None:
            continue
        p = Decimal(p)
        p1 = words[i - 1] if i >= 1 else None
        p2 = words[i - 2] if i >= 2 else None
        neg_at = p1
        if p1 in INTENSIFIERS:
            p = max(Decimal(-1), min(Decimal(1), p * INTENSIFIERS[p1]))
            neg_at = p2
        if neg_at in NEGATORS:
            p *= Decimal("-0.5")
        vals.append(p)
    if not vals:
        return Decimal(0)
    return sum(vals) / len(vals)


def label_valence(score, t=0.05):
    return "positive" if score >= t else "negative" if score <= -t else "neutral"


def label_sign(x):
    return "positive" if x > 0 else "negative" if x < 0 else "neutral"


def fuse(a, b):
    if "negative" in (a, b):
        return "negative"
    if "positive" in (a, b):
        return "positive"
    return "neutral"


def enrich_text(m, lex, stop):
    vt = clean_valence(m)
    pt = clean_polarity(m)
    toks = tokenize(pt)
    ct = content(toks, stop)
    vs = valence_score(vt, lex)
    pm = polarity(ct, lex)
    vl, pl = label_valence(vs), label_sign(pm)
    return {"valence_text": vt, "polarity_text": pt, "tokens": toks, "content_tokens": ct,
            "content_text": " ".join(ct), "valence_score": vs, "valence_sentiment": vl,
            "polarity_score": float(pm), "polarity_sentiment": pl,
            "sentiment_match": "True" if vl == pl else "False", "final_sentiment": fuse(vl, pl)}
