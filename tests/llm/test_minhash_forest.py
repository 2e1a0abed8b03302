"""Groups of similar documents against all-pairs comparison."""

from __future__ import annotations

import random

import pytest
from chatmood.llm import minhash_forest, queries
from conftest import FOLDERS, folder


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(*[words[k:] for k in range(min(3, len(words)))])) if words else frozenset()


def groups(docs: dict[int, str | None]) -> dict[int, int]:
    """Smallest id reachable for each id, by comparing all pairs that share a shingle."""
    sets = {d: shingles(t) for d, t in docs.items()}
    label, holders = {d: d for d in docs}, {}

    def top(d: int) -> int:
        while label[d] != d:
            d = label[d]
        return d
    for d in sorted(sets):
        others: dict[int, int] = {}
        for s in sets[d]:
            for o in holders.setdefault(s, []):
                others[o] = others.get(o, 0) + 1
            holders[s].append(d)
        for o, shared in others.items():
            if 100 * shared >= 85 * (len(sets[d]) + len(sets[o]) - shared):
                a, b = sorted((top(d), top(o)))
                label[b] = a
    return {d: top(d) for d in docs}


@pytest.mark.parametrize("name", FOLDERS)
def test_similar_documents(spark, name):
    docs = {r["doc_id"]: r["text"] for r in queries.read(spark, folder(name), "documents").collect()}
    got = {r["doc_id"]: r.asDict() for r in queries.similar_documents(spark, folder(name)).collect()}
    expected = groups(docs)
    assert got == {d: {"doc_id": d, "n_shingles": len(shingles(t)), "component_id": expected[d], "kept": expected[d] == d}
                   for d, t in docs.items()}


def found(spark, rows) -> dict:
    table = spark.createDataFrame(rows, "doc_id long, text string, component long, digest string")
    return {r["doc_id"]: r["component_id"] for r in minhash_forest.minhash_groups(table).collect()}


def test_groups_dealt_to_tiles_and_deep_regions(spark, monkeypatch):
    # Made-up texts: one base, copies with one to six changed words, and unrelated texts.
    chance = random.Random(5)
    base = [f"w{chance.randrange(500)}" for _ in range(150)]
    docs = {}
    for d in range(300):
        words = list(base) if d % 3 else [f"u{chance.randrange(5000)}" for _ in range(60)]
        for _ in range(chance.randrange(7)):
            words[chance.randrange(len(words))] = f"x{chance.randrange(10 ** 6)}"
        docs[d] = " ".join(words)
    monkeypatch.setattr(minhash_forest, "PART_SHINGLES", 4000)
    got = found(spark, [(d, t, 1, "") for d, t in docs.items()])
    assert got == groups(docs)
    assert len(set(got.values())) > 100


def test_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, long), (8, long + " end"),
            (9, "x y z"), (9, "a completely different text here"), (None, "one two"), (10, "x y z")]
    got = found(spark, [(d, t, 0, "clash") for d, t in rows])
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, None: 4}
    assert found(spark, []) == {}
