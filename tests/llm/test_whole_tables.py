"""Whole-table results of the corpus queries against plain single-process versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from chatmood.llm import queries, syncmers
from conftest import FOLDERS, folder


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark):
    path = folder(request.param)
    docs = {r["doc_id"]: r for r in queries.read(spark, path, "documents").collect()}
    return path, docs


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(df) -> dict:
    rows = [r.asDict() for r in df.collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def test_benchmark_contamination(spark, tables):
    path, docs = tables
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows, lengths = defaultdict(set), set()
    for r in queries.read(spark, path, "benchmark").collect():
        words = word.findall(ascii_lower(r["text"] or ""))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(str(r["item_id"]))
            lengths.add(n)
    got = by_id(queries.benchmark_contamination(spark, path))
    assert got.keys() == docs.keys()
    for doc_id, r in docs.items():
        words = word.findall(ascii_lower(r["text"] or ""))
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        assert got[doc_id] == {"doc_id": doc_id, "n_words": len(words), "n_hit": len(hit), "n_items": len(items),
                               "items_sha256": sha(",".join(sorted(items))), "contaminated": bool(hit)}


def repeated_places(sequences: dict, size: int = 50) -> dict:
    """Per document, the places covered by a run of items that starts in an earlier document."""
    first: dict = {}
    for doc_id in sorted(sequences):
        items = sequences[doc_id]
        for i in range(len(items) - size + 1):
            first.setdefault(hash(items[i:i + size]), doc_id)
    out = {}
    for doc_id, items in sequences.items():
        gone = set()
        for i in range(len(items) - size + 1):
            if first[hash(items[i:i + size])] < doc_id:
                gone.update(range(i, i + size))
        out[doc_id] = gone
    return out


def test_repeated_phrases(spark, tables):
    path, docs = tables
    words = {d: tuple((r["text"] or "").encode().split()) for d, r in docs.items()}
    got = by_id(queries.repeated_phrases(spark, path))
    assert got.keys() == docs.keys()
    for doc_id, gone in repeated_places(words).items():
        kept = b" ".join(w for i, w in enumerate(words[doc_id]) if i not in gone)
        assert got[doc_id] == {"doc_id": doc_id, "n_words": len(words[doc_id]), "n_removed": len(gone),
                               "kept_sha256": sha(kept)}


def test_repeated_bytes(spark, tables):
    path, docs = tables
    data = {d: (r["text"] or "").encode() for d, r in docs.items()}
    got = by_id(queries.repeated_bytes(spark, path))
    assert got.keys() == docs.keys()
    for doc_id, gone in repeated_places(data).items():
        kept = bytes(b for i, b in enumerate(data[doc_id]) if i not in gone)
        assert got[doc_id] == {"doc_id": doc_id, "n_bytes": len(data[doc_id]), "n_removed": len(gone),
                               "n_spans": sum(i - 1 not in gone for i in gone), "kept_sha256": sha(kept)}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, tables):
    path, docs = tables
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    got = by_id(queries.personal_data(spark, path))
    assert got.keys() == docs.keys()
    for doc_id, r in docs.items():
        spans, counts = [], defaultdict(int)
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, r["text"] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
                if good:
                    spans.append(f"{kind}:{m.start()}:{m.end()}")
                    counts[kind] += 1
        row = got[doc_id]
        assert row["base_sha256"] == sha(",".join(spans))
        assert [row[f"n_{k}"] for k in patterns] == [counts[k] for k in patterns]
        assert set(spans) <= set(row["spans"].split(","))


def test_source_mix(spark, tables):
    path, docs = tables
    size = {d: len((r["text"] or "").encode().split()) for d, r in docs.items()}
    total = defaultdict(int)
    for d, r in docs.items():
        total[r["source"]] += size[d]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, budget = {}, set(names), 1.5 * sum(size.values())
    while free:
        share = {s: budget * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * total[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * total[s] for s in full}
        budget -= sum(2 * total[s] for s in full)
        free -= full
    got = by_id(queries.source_mix(spark, path))
    assert got.keys() == docs.keys()
    taken = defaultdict(int)
    for d, row in got.items():
        source = docs[d]["source"]
        assert (row["size"], row["source_size"]) == (size[d], total[source])
        assert row["target"] == pytest.approx(target[source])
        assert 0 <= row["taken"] <= 2 * size[d]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert by_id(queries.source_mix(spark, path)) == got


def test_near_duplicate_groups(spark, tables):
    path, docs = tables
    prints = {}
    for d, r in docs.items():
        words = (r["text"] or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
        prints[d] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0
    component = {d: d for d in prints}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d
    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                component[y] = x
    got = by_id(queries.near_duplicate_groups(spark, path))
    assert got == {d: {"doc_id": d, "fingerprint": f"{prints[d]:016x}", "component_id": root(d)} for d in ids}


def test_document_fingerprints(spark, tables):
    path, docs = tables
    ids = sorted(docs)
    text = {d: docs[d]["text"] or "" for d in ids}
    got = by_id(queries.document_fingerprints(spark, path))
    assert got.keys() == docs.keys()
    same = {}
    for d, following in zip(ids, [*ids[1:], ids[0]]):
        half = len(text[d]) // 2
        assert got[d]["n_chars"] == len(text[d])
        assert got[d]["edited_sha256"] == sha(text[d][:len(text[d]) - half] + text[following][:half])
        assert same.setdefault(text[d], got[d]["fingerprint"]) == got[d]["fingerprint"]
        assert 0 <= got[d]["near_edited"] <= 1 and 0 <= got[d]["near_next"] <= 1
        if got[d]["fingerprint"] == got[following]["fingerprint"]:
            assert got[d]["near_next"] == 1
    long = [d for d in ids if len(text[d]) > 2000]
    assert sum(got[d]["near_edited"] > 0.25 for d in long) > 0.9 * len(long)
    assert sum(got[d]["near_edited"] >= got[d]["near_next"] for d in long) > 0.95 * len(long)


def anchors_of(text: str) -> list[tuple[int, int]]:
    """Closed syncmers of six words by their smallest pair of words, as (hash, place)."""
    def mixed(*values: int) -> int:
        seed = 42
        for v in values:
            seed = xxhash.xxh64_intdigest((v % 2 ** 64).to_bytes(8, "little"), seed)
        return seed - 2 ** 64 if seed >= 2 ** 63 else seed
    words = [xxhash.xxh64_intdigest(w, 42) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    pairs = [mixed(a, b) for a, b in zip(words, words[1:])]
    found = []
    for at in range(len(words) - 5):
        inner = pairs[at:at + 5]
        if min(inner) in (inner[0], inner[4]):
            found.append((mixed(inner[0], inner[2], inner[4], inner[4]), at))
    return found


def likeness(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> float:
    first_a, first_b = ({h: p for h, p in reversed(x)} for x in (a, b))
    shifts = [first_b[h] - p for h, p in sorted(first_a.items(), key=lambda x: x[1]) if h in first_b]
    in_line = sum(len(shifts) == 1 or s in shifts[max(0, i - 1):i] + shifts[i + 1:i + 2] for i, s in enumerate(shifts))
    return 2 * in_line / (len(first_a) + len(first_b)) if first_a or first_b else 1.0


def test_anchors_and_their_likeness(spark, tables):
    path, docs = tables
    rows = {r["doc_id"]: r for r in syncmers.edited_fingerprints(queries.read(spark, path, "documents")).collect()}
    places = {d: [(a["hash"], a["place"]) for a in r["anchors"]] for d, r in rows.items()}
    ids = sorted(rows)
    for d, following in zip(ids, [*ids[1:], ids[0]]):
        if len((docs[d]["text"] or "").split()) >= 6:
            assert places[d] == anchors_of(docs[d]["text"])
        edited = [(a["hash"], a["place"]) for a in rows[d]["edited_anchors"]]
        assert rows[d]["near_edited"] == pytest.approx(likeness(places[d], edited))
        assert rows[d]["near_next"] == pytest.approx(likeness(places[d], places[following]))


def test_languages_and_quality_of_held_out_documents(spark, tables):
    path, docs = tables
    languages = by_id(queries.document_languages(spark, path))
    assert languages.keys() == docs.keys()
    held = [d for d, r in languages.items() if r["held_out"] and docs[d]["lang"] and docs[d]["text"]]
    assert sum(languages[d]["lang_pred"] == docs[d]["lang"] for d in held) > 0.95 * len(held)
    assert all((languages[d]["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
               for d, r in docs.items())
    labels = {r["doc_id"]: r["quality"] for r in queries.read(spark, path, "labels").collect()}
    quality = by_id(queries.document_quality(spark, path))
    assert quality.keys() == docs.keys()
    held = [d for d, r in quality.items() if r["held_out"] and labels.get(d) is not None and docs[d]["text"]]
    assert sum(quality[d]["predicted"] == labels[d] for d in held) > 0.85 * len(held)
