"""The two passage indexes against a plain search, on made-up sequences with shared and periodic parts."""

from __future__ import annotations

import numpy as np
import pytest
from chatmood.llm import phrase_index, repeats
from chatmood.llm.passages import WINDOW, gram_hashes, sliding_minimum


def made_up_segments(seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    base = [rng.integers(97, 100 + seed % 5, rng.integers(50, 300)).astype(np.uint8) for _ in range(4)]
    out = []
    while len(out) < 15:
        (a, b), cuts = (base[i] for i in rng.integers(0, 4, 2)), rng.random(4)
        parts = [p[int(min(c) * len(p)):int(max(c) * len(p))] for p, c in ((a, cuts[:2]), (b, cuts[2:]))]
        same = np.repeat(np.uint8(65), rng.integers(0, 160) * (rng.random() < 0.3))
        if sum(map(len, parts)) + len(same) >= WINDOW:
            out.append(np.concatenate((*parts, same)))
    return out


def covered_by_earlier(segments: list[np.ndarray]) -> list[list[bool]]:
    first: dict = {}
    for doc, s in enumerate(segments):
        for i in range(len(s) - WINDOW + 1):
            first.setdefault(s[i:i + WINDOW].tobytes(), doc)
    out = []
    for doc, s in enumerate(segments):
        covered = [False] * len(s)
        for i in range(len(s) - WINDOW + 1):
            if first[s[i:i + WINDOW].tobytes()] < doc:
                covered[i:i + WINDOW] = [True] * WINDOW
        out.append(covered)
    return out


@pytest.mark.parametrize("seed", range(20))
def test_indexes_find_what_earlier_documents_have(seed):
    segments = made_up_segments(seed)
    want, docs = covered_by_earlier(segments), np.arange(len(segments))
    for found in (repeats.earlier_strings(segments, docs),
                  phrase_index.earlier_passages([s.astype(np.uint64) * 7 for s in segments], docs)):
        for edges, expected in zip(found, want, strict=True):
            covered = [False] * len(expected)
            for a, b in edges.reshape(-1, 2).tolist():
                covered[a:b] = [True] * (b - a)
            assert covered == expected


def test_rolling_helpers_depend_on_content_alone():
    values = np.random.default_rng(0).integers(0, 2 ** 63, 200, dtype=np.uint64)
    for size in (1, 5, 12, 20):
        grams = gram_hashes(values, size)
        assert len(grams) == 200 - size + 1
        assert (gram_hashes(values[30:], size) == grams[30:]).all()
    assert (sliding_minimum(values, 7) == [min(values[i:i + 7]) for i in range(194)]).all()
