"""Conversation repair and the prefix trie on made-up turns: odd rows, long conversations, ties and equal hashes."""

from __future__ import annotations

import random
from functools import cmp_to_key

import pytest
from chatmood.llm import audit, conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, conv string, digest string, position int, block int"


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], SCHEMA)


def repaired(spark, rows: list[tuple], **options) -> tuple[dict, dict]:
    """Audit letters and repaired turns of each conversation."""
    turns = table(spark, rows)
    edits = conversation_repair.conversation_edits(turns, **options)
    letters: dict = {}
    for r in sorted(edits.collect(), key=lambda r: r["position"]):
        letters[r["conv"]["id"]] = letters.get(r["conv"]["id"], "") + r["edit"] + "I" * len(r["appended"])
    said: dict = {}
    for r in sorted(conversation_repair.repaired_turns(turns, edits).collect(), key=lambda r: (r["position"], r["part"])):
        said.setdefault(r["conv"]["id"], []).append((r["role"], r["text"]))
    return letters, said


def test_repairs_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, 0, "assistant", "Lost."), (3, 0, "user", " \n"), (3, 1, "user", None),
            (4, 0, "user", "Cut"), (4, 1, "assistant", "Fine."), (4, 2, "assistant", "Fine."), (5, None, None, "No role."),
            (5, 1, "assistant", "So."), (None, 0, "user", "Q."), (None, 0, "user", "Q."), (None, 1, "assistant", "x" * 300_000 + ".")]
    letters, said = repaired(spark, rows)
    assert letters == {1: "KK", 2: "IK", 3: "DD", 4: "KKD", 5: "RK", None: "KDK"}
    assert said[4] == [("user", "Cut"), ("assistant", "Fine.")]
    assert said[5] == [("user", "No role."), ("assistant", "So.")]
    assert said[None][0] == ("user", "Q.") and len(said[None]) == 2
    assert repaired(spark, []) == ({}, {})


def test_blocks_do_not_change_a_repair(spark):
    chance = random.Random(3)
    rows = [(conv, k, chance.choice(["user", "assistant", "assistant", "system", None]), f"turn {k % 37}{chance.choice(['.', '', '!'])}")
            for conv, n in ((1, 400), (2, 17), (3, 16), (4, 1)) for k in range(n)]
    whole = repaired(spark, rows)
    for size in (4, 16):
        assert repaired(spark, rows, turns_per_block=size) == whole


@pytest.mark.parametrize("modulus", [audit.MODULUS, 2, 1])
def test_paths_compare_like_texts_whatever_their_hashes(monkeypatch, modulus):
    monkeypatch.setattr(audit, "MODULUS", modulus)
    chance, ends = random.Random(1), [audit.Edit(None, "", 0)]
    for _ in range(40):
        ends = [audit.Edit(chance.choice(ends), chance.choice("DKR"), 0) for _ in range(12)]
    texts = {id(e): "".join(x.label for x in e.path()) for e in ends}
    in_order = sorted(ends, key=cmp_to_key(audit.compare))
    assert [texts[id(e)] for e in in_order] == sorted(texts.values())


def test_trie_of_odd_conversations(spark):
    long = [(7, k, "user", f"t{k}") for k in range(40)]
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "a"), (3, None, None, None), (None, 0, "user", "a"),
            *long, *[(8, k, r, t) for _, k, r, t in long[:20]]]
    got = {(r["conv_id"], r["depth"]): r for r in prefix_trie.prefix_trie(table(spark, rows)).collect()}
    root = got[None, 0]
    assert (root["n_convs"], root["n_children"], root["n_leaves"]) == (6, 3, 3)
    assert (got[None, 1]["n_convs"], got[None, 1]["n_children"], got[1, 2]["parent_conv_id"]) == (3, 1, None)
    assert (got[7, 20]["n_convs"], got[7, 21]["n_convs"], got[7, 40]["n_children"]) == (2, 1, 0)
    assert got[7, 1]["saved_tokens"] == sum(len(t) for *_, t in long[:20])
    assert len(got) == 1 + 2 + 1 + 40
    assert prefix_trie.prefix_trie(table(spark, [])).collect() == []
