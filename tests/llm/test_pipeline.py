"""The rows that the corpus pipeline keeps after every stage, the mix included."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline
from chatmood.llm import mixing, queries, simhash
from conftest import folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def windows(text: str | None, size: int) -> set[tuple]:
    words = words_of(text)
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_rows_after_every_stage(spark):
    path = folder("sf0.01")
    columns = queries.read(spark, path, "documents").columns
    docs, rows = queries.read(spark, path, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path).checkpoint()
        rows[name] = docs.collect()
    ids = {name: [r["doc_id"] for r in found] for name, found in rows.items()}
    original = {r["doc_id"]: r["text"] for r in queries.read(spark, path, "documents").collect()}

    lettered = {d for d, t in original.items() if t and any(map(str.isalpha, t))}
    assert set(ids["language"]) <= lettered and len(ids["language"]) > 0.97 * len(lettered)

    prints = {d: simhash.fingerprint_text(original[d], 4) % 2 ** 64 for d in ids["language"]}
    kept = ids["near_duplicates"]
    assert all((prints[a] ^ prints[b]).bit_count() > 4 for i, a in enumerate(kept) for b in kept[:i])
    gone = set(ids["language"]) - set(kept)
    assert all(any((prints[d] ^ p).bit_count() <= 4 for other, p in prints.items() if other != d) for d in gone)

    items = [words_of(r["text"]) for r in queries.read(spark, path, "benchmark").collect()]
    asked = defaultdict(set)
    for words in items:
        size = min(10, len(words))
        asked[size] |= {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()
    clean = {d for d in kept if not any(windows(original[d], size) & grams for size, grams in asked.items())}
    assert set(ids["benchmarks"]) == clean

    assert sorted(ids["personal_data"]) == sorted(clean)
    assert not any(re.search(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[a-z]", r["text"]) for r in rows["personal_data"])

    masked = {r["doc_id"]: r for r in rows["personal_data"]}
    planned = {r["doc_id"]: r for r in mixing.mix_sources(spark.createDataFrame(rows["personal_data"])).collect()}
    taken = Counter()
    for r in rows["mix"]:
        words, whole = (t.encode().split() for t in (r["text"], masked[r["doc_id"]]["text"]))
        taken[r["doc_id"]] += len(words)
        assert words == whole[:len(words)]
        assert [r[c] for c in columns if c != "text"] == [masked[r["doc_id"]][c] for c in columns if c != "text"]
    assert taken == Counter({d: r["taken"] for d, r in planned.items() if r["taken"]})
    assert sorted(map(str, corpus_pipeline.run(spark, path).collect())) == sorted(map(str, rows["mix"]))
